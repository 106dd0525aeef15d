with accepted as (
    select *, json_extract_string(body, '$.neo_reference_id') as body_id
    from neo_lookups
    where http_status = 200 and coalesce(json_valid(body), false) and json_type(body) = 'OBJECT'
      and coalesce(json_type(body, '$.neo_reference_id'), 'NULL') <> 'NULL'
      and coalesce(json_type(body, '$.close_approach_data'), 'NULL') <> 'NULL'
), m as (
    select lookup_id,
           (cast(try_cast(json_extract_string(body, '$.estimated_diameter.kilometers.estimated_diameter_min') as float) as double) + cast(try_cast(json_extract_string(body, '$.estimated_diameter.kilometers.estimated_diameter_max') as float) as double)) / 2 as d,
           cast(try_cast(json_extract_string(body, '$.absolute_magnitude_h') as float) as double) as h
    from accepted
)
select lookup_id, case when d > 0 then pow(10, -2 * log10(d) + 6.2472 - 0.4 * h) end as albedo from m
