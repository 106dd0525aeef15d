with r as (
    select run_id, window_start, window_end from extract_runs
    where status = 'succeeded' order by run_id limit 1
)
select f.entry_id, f.response_id, f.feed_date, f.neo_reference_id, f.name, f.nasa_jpl_url,
       f.absolute_magnitude_h, f.is_potentially_hazardous_asteroid,
       cast(len(f.close_approach_data) as integer) as approach_count, f.landed_at
from neo_feed f
join feed_responses p on p.response_id = f.response_id and p.http_status = 200
join r on r.run_id = p.run_id
where cast(f.feed_date as date) between r.window_start and r.window_end
