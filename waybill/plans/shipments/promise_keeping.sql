WITH promised AS (
  SELECT p.*, created_at, delivered_at, created_at + to_hours(promised_hours) AS deadline
  FROM log_shipments AS s JOIN delivery_promises AS p ON p.priority = s.priority
  WHERE promised_hours > 0
    AND (p.origin = s.origin AND p.destination = s.destination
         OR p.origin IS NULL AND p.destination IS NULL)
  QUALIFY row_number() OVER (
    PARTITION BY shipment_id ORDER BY p.origin IS NULL, promise_id DESC
  ) = 1
)
SELECT promise_id, origin, destination, priority, promised_hours, count(*) AS due,
       count(*) FILTER (delivered_at BETWEEN created_at AND deadline) AS on_time,
       count(*) FILTER (delivered_at > deadline) AS late,
       count(*) FILTER (delivered_at IS NULL) AS undelivered,
       count(*) FILTER (delivered_at < created_at) AS misdated,
       100 * on_time / due AS on_time_pct
FROM promised
WHERE deadline <= (SELECT max(event_time) FROM log_events)
GROUP BY promise_id, origin, destination, priority, promised_hours
