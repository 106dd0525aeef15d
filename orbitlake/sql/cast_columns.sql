-- Spark refuses integer text with a fraction, DuckDB rounds it: guard by pattern.
select f.entry_id,
       case when regexp_full_match(trim(f.neo_reference_id), '[+-]?[0-9]+')
            then try_cast(trim(f.neo_reference_id) as integer) end as neo_reference_id,
       try_cast(trim(u.el.relative_velocity.kilometers_per_hour) as double) as relative_velocity,
       try_cast(trim(u.el.miss_distance.kilometers) as double) as miss_distance
from neo_feed f, unnest(f.close_approach_data) as u(el)
