select entry_id, response_id, feed_date, neo_reference_id, landed_at from neo_feed
union all
select entry_id, response_id, feed_date, neo_reference_id, landed_at from neo_feed
