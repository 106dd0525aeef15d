with accepted as (
    select *, json_extract_string(body, '$.neo_reference_id') as body_id
    from neo_lookups
    where http_status = 200 and coalesce(json_valid(body), false) and json_type(body) = 'OBJECT'
      and coalesce(json_type(body, '$.neo_reference_id'), 'NULL') <> 'NULL'
      and coalesce(json_type(body, '$.close_approach_data'), 'NULL') <> 'NULL'
), ok as (
    select a.* from accepted a join extract_runs x on x.run_id = a.run_id and x.status = 'succeeded'
), obj as (
    select case when regexp_full_match(trim(body_id), '[+-]?[0-9]+') then try_cast(trim(body_id) as integer) end as neo_reference_id,
           json_extract_string(body, '$.name') as name,
           json_extract_string(body, '$.nasa_jpl_url') as nasa_jpl_url,
           try_cast(json_extract_string(body, '$.is_potentially_hazardous_asteroid') as boolean)
               as is_potentially_hazardous_asteroid,
           try_cast(json_extract_string(body, '$.absolute_magnitude_h') as float) as absolute_magnitude_h,
           try_cast(json_extract_string(body, '$.estimated_diameter.kilometers.estimated_diameter_min') as float) as estimated_diameter_min,
           try_cast(json_extract_string(body, '$.estimated_diameter.kilometers.estimated_diameter_max') as float) as estimated_diameter_max,
           cast(len(list_filter(json_transform(json_extract(body, '$.close_approach_data'), '[{"orbiting_body":"VARCHAR"}]'), lambda x: x.orbiting_body = 'Earth')) as smallint) as approaches_to_earth,
           run_id, fetched_at, lookup_id
    from ok
), dim as (
    select * exclude (rn, run_id, fetched_at, lookup_id) from (
        select *, row_number() over (partition by neo_reference_id
                                     order by run_id desc, fetched_at desc, lookup_id desc) as rn
        from obj where neo_reference_id is not null
    ) where rn = 1
)
select * from dim
