select entry_id, neo_reference_id, landed_at from neo_feed
