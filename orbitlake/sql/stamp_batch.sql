with r as (
    select run_id, run_date, window_start, window_end from extract_runs
    where status = 'succeeded' order by run_id limit 1
)
select f.entry_id, f.neo_reference_id, r.run_date as extraction_date
from neo_feed f
join feed_responses p on p.response_id = f.response_id and p.http_status = 200
join r on r.run_id = p.run_id
where cast(f.feed_date as date) between r.window_start and r.window_end
