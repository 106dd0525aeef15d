-- Facts of every succeeded run, cleaned leniently to the declared fact spec.
with e as (
    select f.neo_reference_id, f.close_approach_data, x.run_date
    from neo_feed f
    join feed_responses p on p.response_id = f.response_id and p.http_status = 200
    join extract_runs x on x.run_id = p.run_id and x.status = 'succeeded'
    where cast(f.feed_date as date) between x.window_start and x.window_end
), t as (
    select e.neo_reference_id, e.run_date, u.el, epoch_ms(u.el.epoch_date_close_approach) as ts
    from e, unnest(e.close_approach_data) as u(el)
)
select case when regexp_full_match(trim(neo_reference_id), '[+-]?[0-9]+')
            then try_cast(trim(neo_reference_id) as integer) end as neo_reference_id,
       try_cast(trim(el.relative_velocity.kilometers_per_hour) as double) as relative_velocity,
       try_cast(trim(el.miss_distance.kilometers) as double) as miss_distance,
       ts as approach_datetime,
       cast(year(ts) as smallint) as year,
       cast(month(ts) as tinyint) as month,
       cast(ceil((day(ts) + isodow(date_trunc('month', ts)) - 1) / 7.0) as tinyint) as week,
       run_date as extraction_date
from t
