select f.entry_id, epoch_ms(u.el.epoch_date_close_approach) as approach_datetime,
       cast(year(epoch_ms(u.el.epoch_date_close_approach)) as integer) as year,
       cast(month(epoch_ms(u.el.epoch_date_close_approach)) as integer) as month
from neo_feed f, unnest(f.close_approach_data) as u(el)
