with pages as (
    select run_id,
           count(distinct case when http_status = 200 then page end) as pages_ok,
           count(*) filter (where http_status <> 200) as failed_requests,
           max(page_count) as page_count
    from feed_responses group by run_id
), entries as (
    select p.run_id, count(*) as entries
    from neo_feed f join feed_responses p on p.response_id = f.response_id and p.http_status = 200
    group by p.run_id
), looked as (
    select run_id, count(*) as lookups, count(*) filter (where case
        when http_status is null or http_status <> 200 then 'status'
        when not coalesce(json_valid(body), false) or json_type(body) <> 'OBJECT' then 'not_json'
        when coalesce(json_type(body, '$.neo_reference_id'), 'NULL') = 'NULL'
          or coalesce(json_type(body, '$.close_approach_data'), 'NULL') = 'NULL' then 'missing_field'
    end is not null) as rejected
    from neo_lookups group by run_id
)
select x.run_id, x.status,
       cast(coalesce(pages_ok, 0) as bigint) as pages_ok,
       cast(coalesce(failed_requests, 0) as bigint) as failed_requests,
       coalesce(pages_ok is not null and pages_ok = page_count, false) as complete,
       cast(coalesce(entries, 0) as bigint) as entries,
       cast(coalesce(lookups, 0) as bigint) as lookups,
       cast(coalesce(rejected, 0) as bigint) as rejected
from extract_runs x
left join pages using (run_id) left join entries using (run_id) left join looked using (run_id)
