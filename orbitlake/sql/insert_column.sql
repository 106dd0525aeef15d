select response_id, run_id, (select run_date from extract_runs where status = 'succeeded' order by run_id limit 1) as batch_date, start_date, end_date, page,
       page_count, requested_at, landed_at, http_status, element_count, error_body
from feed_responses
