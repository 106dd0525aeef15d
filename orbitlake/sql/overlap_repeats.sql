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
select neo_reference_id, ts as approach_datetime, cast(count(distinct run_id) as integer) as n_runs,
       min(run_id) as first_run_id, max(run_id) as last_run_id,
       coalesce(min(el.relative_velocity.kilometers_per_hour) <> max(el.relative_velocity.kilometers_per_hour)
                or (count(el.relative_velocity.kilometers_per_hour) > 0
                    and count(el.relative_velocity.kilometers_per_hour) < count(*)), false) as velocity_changed
from t where neo_reference_id is not null
group by neo_reference_id, ts
having count(distinct run_id) >= 2
