SELECT log_id, "timestamp", event_time
FROM log_events
