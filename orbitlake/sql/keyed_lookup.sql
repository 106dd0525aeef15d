with r as (
    select run_id, window_start, window_end from extract_runs
    where status = 'succeeded' order by run_id limit 1
), k as (
    select distinct f.neo_reference_id
    from neo_feed f
    join feed_responses p on p.response_id = f.response_id and p.http_status = 200
    join r on r.run_id = p.run_id
    where cast(f.feed_date as date) between r.window_start and r.window_end
      and f.neo_reference_id is not null and len(f.close_approach_data) > 0
)
select l.* from neo_lookups l
where l.run_id = (select run_id from r) and l.requested_id in (select neo_reference_id from k)
