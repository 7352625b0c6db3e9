-- The exact counts that rolling_distinct_approx estimates.
WITH dated AS (
  SELECT *, event_time::DATE AS event_date FROM log_events WHERE event_time IS NOT NULL
)
SELECT destination, today.event_date, events,
       count(DISTINCT vehicle_id) AS vehicles, count(DISTINCT shipment_id) AS shipments
FROM (SELECT destination, event_date, count(*) AS events FROM dated GROUP BY ALL) AS today
JOIN dated USING (destination)
WHERE today.event_date - dated.event_date BETWEEN 0 AND 6
GROUP BY ALL
