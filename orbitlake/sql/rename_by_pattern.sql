select f.entry_id, f.neo_reference_id,
       u.el.relative_velocity.kilometers_per_hour as relative_velocity,
       u.el.miss_distance.kilometers as miss_distance
from neo_feed f, unnest(f.close_approach_data) as u(el)
