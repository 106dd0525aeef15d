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
), accepted as (
    select *, json_extract_string(body, '$.neo_reference_id') as body_id
    from neo_lookups
    where http_status = 200 and coalesce(json_valid(body), false) and json_type(body) = 'OBJECT'
      and coalesce(json_type(body, '$.neo_reference_id'), 'NULL') <> 'NULL'
      and coalesce(json_type(body, '$.close_approach_data'), 'NULL') <> 'NULL'
), first_doc as (
    select case when regexp_full_match(trim(body_id), '[+-]?[0-9]+') then try_cast(trim(body_id) as integer) end as id, min(a.run_id) as r
    from accepted a join extract_runs x on x.run_id = a.run_id and x.status = 'succeeded'
    group by 1
), g as (
    select t.run_id, t.neo_reference_id, t.ts as approach_datetime,
           case
               when t.neo_reference_id is null then 'null_id'
               when case when regexp_full_match(trim(t.neo_reference_id), '[+-]?[0-9]+') then try_cast(trim(t.neo_reference_id) as integer) end is null then 'bad_id'
               when d.r is null or d.r > t.run_id then 'no_object'
           end as reason
    from t left join first_doc d on d.id = case when regexp_full_match(trim(t.neo_reference_id), '[+-]?[0-9]+') then try_cast(trim(t.neo_reference_id) as integer) end
)
select * from g where reason is not null
