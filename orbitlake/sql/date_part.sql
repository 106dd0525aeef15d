select f.entry_id, epoch_ms(u.el.epoch_date_close_approach) as approach_datetime,
       cast(epoch_ms(u.el.epoch_date_close_approach) as date) as approach_date
from neo_feed f, unnest(f.close_approach_data) as u(el)
