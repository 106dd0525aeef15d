with b as (select min(window_start) as s, max(run_date) as t from extract_runs)
select cast(row_number() over (order by g.ws) as integer) as step,
       cast(g.ws as date) as window_start, cast(g.ws + interval 7 day as date) as window_end
from b, generate_series(cast(b.s as timestamp), cast(b.t as timestamp), interval 7 day) as g(ws)
