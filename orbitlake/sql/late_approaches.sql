with e as (
    select f.entry_id, f.neo_reference_id, f.close_approach_data, x.run_id, x.window_start
    from neo_feed f
    join feed_responses p on p.response_id = f.response_id and p.http_status = 200
    join extract_runs x on x.run_id = p.run_id and x.status = 'succeeded'
), t as (
    select e.entry_id, e.run_id, e.neo_reference_id, e.window_start,
           cast(epoch_ms(u.el.epoch_date_close_approach) as date) as approach_date
    from e, unnest(e.close_approach_data) as u(el)
)
select entry_id, run_id, neo_reference_id, approach_date, window_start,
       cast(window_start - approach_date as integer) as days_late
from t where approach_date < window_start
