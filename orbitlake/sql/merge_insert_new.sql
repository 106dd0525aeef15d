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
), last as (select max(run_id) as r from extract_runs where status = 'succeeded'),
tgt as (select * from t where run_id < (select r from last)),
src as (select * from t where run_id = (select r from last))
select neo_reference_id, el.epoch_date_close_approach as epoch_date_close_approach, ts as approach_datetime,
       el.relative_velocity.kilometers_per_hour as relative_velocity__kilometers_per_hour,
       el.miss_distance.kilometers as miss_distance__kilometers, run_date as extraction_date
from (
    select * from tgt
    union all
    select * from src s
    where not exists (select 1 from tgt where tgt.ts = s.ts and tgt.neo_reference_id = s.neo_reference_id)
)
