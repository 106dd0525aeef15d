with t as (
    select f.entry_id, epoch_ms(u.el.epoch_date_close_approach) as ts
    from neo_feed f, unnest(f.close_approach_data) as u(el)
)
select entry_id, ts as approach_datetime,
       cast(ceil((day(ts) + isodow(date_trunc('month', ts)) - 1) / 7.0) as integer) as week
from t
