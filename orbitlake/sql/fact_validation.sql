with r as (
    select f.entry_id, f.neo_reference_id as id,
           u.el.relative_velocity.kilometers_per_hour as v, u.el.miss_distance.kilometers as d,
           u.el.epoch_date_close_approach as ms
    from neo_feed f, unnest(f.close_approach_data) as u(el)
), p as (
    select entry_id, 'neo_reference_id' as field,
           case when id is null then 'null'
                when try_cast(trim(id) as integer) is null
                     or not regexp_full_match(trim(id), '[+-]?[0-9]+') then 'not_integer' end as problem
    from r
    union all
    select entry_id, 'relative_velocity__kilometers_per_hour',
           case when v is null then 'null' when not regexp_full_match(v, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') then 'not_number' end
    from r
    union all
    select entry_id, 'miss_distance__kilometers',
           case when d is null then 'null' when not regexp_full_match(d, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') then 'not_number' end
    from r
    union all
    select entry_id, 'epoch_date_close_approach', case when ms is null then 'null' end from r
)
select entry_id, field, problem from p where problem is not null
