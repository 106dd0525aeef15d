select * from feed_responses
