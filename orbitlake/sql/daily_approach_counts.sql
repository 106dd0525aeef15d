with e as (
    select f.entry_id, f.neo_reference_id, f.close_approach_data, x.run_id, x.run_date
    from neo_feed f
    join feed_responses p on p.response_id = f.response_id and p.http_status = 200
    join extract_runs x on x.run_id = p.run_id and x.status = 'succeeded'
    where cast(f.feed_date as date) between x.window_start and x.window_end
), t as (
    select e.entry_id, e.neo_reference_id, e.run_id, e.run_date, u.el,
           epoch_ms(u.el.epoch_date_close_approach) as ts
    from e, unnest(e.close_approach_data) as u(el)
), c as (
    select case when regexp_full_match(trim(neo_reference_id), '[+-]?[0-9]+') then try_cast(trim(neo_reference_id) as integer) end as neo_reference_id,
           try_cast(trim(el.relative_velocity.kilometers_per_hour) as double) as relative_velocity,
           try_cast(trim(el.miss_distance.kilometers) as double) as miss_distance,
           ts as approach_datetime,
           cast(year(ts) as smallint) as year,
           cast(month(ts) as tinyint) as month,
           cast(ceil((day(ts) + isodow(date_trunc('month', ts)) - 1) / 7.0) as tinyint) as week,
           run_date as extraction_date,
           run_id
    from t
), firsts as (
    select approach_datetime, neo_reference_id, min(run_id) as first_run
    from c where approach_datetime is not null and neo_reference_id is not null
    group by approach_datetime, neo_reference_id
), s as (
    select c.* from c
    left join firsts f on f.approach_datetime = c.approach_datetime and f.neo_reference_id = c.neo_reference_id
    where c.neo_reference_id is null or c.approach_datetime is null or c.run_id = f.first_run
)
select cast(approach_datetime as date) as approach_date, count(*) as approaches,
       count(distinct neo_reference_id) as objects
from s group by cast(approach_datetime as date)
