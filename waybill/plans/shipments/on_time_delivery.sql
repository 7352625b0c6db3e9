SELECT destination, priority, count(*) AS due,
       count(*) FILTER (delivered_at BETWEEN created_at AND deadline) AS on_time,
       count(*) FILTER (delivered_at > deadline) AS late,
       count(*) FILTER (delivered_at IS NULL) AS undelivered,
       count(*) FILTER (delivered_at < created_at) AS misdated,
       100 * on_time / due AS on_time_pct
FROM (
  SELECT *, created_at + to_hours(CASE WHEN priority = 'High' THEN 24 ELSE 48 END) AS deadline
  FROM log_shipments
)
WHERE deadline <= (SELECT max(event_time) FROM log_events)
GROUP BY destination, priority
