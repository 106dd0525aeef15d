select f.entry_id, epoch_ms(u.el.epoch_date_close_approach) as approach_datetime,
       strftime(epoch_ms(u.el.epoch_date_close_approach), '%H:%M:%S') as approach_time
from neo_feed f, unnest(f.close_approach_data) as u(el)
