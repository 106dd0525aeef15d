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
)
select neo_reference_id, ts as approach_datetime, cast(year(ts) as integer) as year,
       cast(month(ts) as integer) as month, cast(ceil((day(ts) + isodow(date_trunc('month', ts)) - 1) / 7.0) as integer) as week, run_date as extraction_date
from t
