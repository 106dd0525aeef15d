select f.entry_id, f.neo_reference_id,
       u.el.close_approach_date as close_approach_date,
       u.el.close_approach_date_full as close_approach_date_full,
       u.el.epoch_date_close_approach as epoch_date_close_approach,
       u.el.relative_velocity.kilometers_per_second as relative_velocity__kilometers_per_second,
       u.el.relative_velocity.kilometers_per_hour as relative_velocity__kilometers_per_hour,
       u.el.relative_velocity.miles_per_hour as relative_velocity__miles_per_hour,
       u.el.miss_distance.astronomical as miss_distance__astronomical,
       u.el.miss_distance.lunar as miss_distance__lunar,
       u.el.miss_distance.kilometers as miss_distance__kilometers,
       u.el.miss_distance.miles as miss_distance__miles,
       u.el.orbiting_body as orbiting_body
from neo_feed f, unnest(f.close_approach_data) as u(el)
