select distinct dataset, window_start, window_end, run_date
from extract_runs where status = 'succeeded'
