with r as (
    select run_id, run_date, window_start, window_end from extract_runs
    where status = 'succeeded' order by run_id limit 1
), e as (
    select f.neo_reference_id, f.close_approach_data, r.run_date
    from neo_feed f
    join feed_responses p on p.response_id = f.response_id and p.http_status = 200
    join r on r.run_id = p.run_id
    where cast(f.feed_date as date) between r.window_start and r.window_end
), x as (
    select e.neo_reference_id, e.run_date, u.el, epoch_ms(u.el.epoch_date_close_approach) as ts
    from e, unnest(e.close_approach_data) as u(el)
)
select neo_reference_id,
       el.close_approach_date as close_approach_date,
       el.close_approach_date_full as close_approach_date_full,
       el.epoch_date_close_approach as epoch_date_close_approach,
       el.relative_velocity.kilometers_per_second as relative_velocity__kilometers_per_second,
       el.relative_velocity.kilometers_per_hour as relative_velocity__kilometers_per_hour,
       el.relative_velocity.miles_per_hour as relative_velocity__miles_per_hour,
       el.miss_distance.astronomical as miss_distance__astronomical,
       el.miss_distance.lunar as miss_distance__lunar,
       el.miss_distance.kilometers as miss_distance__kilometers,
       el.miss_distance.miles as miss_distance__miles,
       el.orbiting_body as orbiting_body,
       ts as approach_datetime,
       cast(year(ts) as integer) as year,
       cast(month(ts) as integer) as month,
       cast(ceil((day(ts) + isodow(date_trunc('month', ts)) - 1) / 7.0) as integer) as week,
       run_date as extraction_date
from x
