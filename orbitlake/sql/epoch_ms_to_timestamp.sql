select f.entry_id, u.el.epoch_date_close_approach as epoch_date_close_approach,
       epoch_ms(u.el.epoch_date_close_approach) as approach_datetime
from neo_feed f, unnest(f.close_approach_data) as u(el)
