with d as (select max(run_date) as d from extract_runs),
c as (
    select dataset, max(window_end) as e from extract_runs
    where status = 'succeeded' and run_date < (select d from d) group by dataset
),
ds as (
    select dataset, e from c
    union all
    select 'close_approach_data', null where not exists (select 1 from c where dataset = 'close_approach_data')
)
select dataset, coalesce(e, (select d from d)) as window_start,
       cast(coalesce(e, (select d from d)) + 7 as date) as window_end
from ds
