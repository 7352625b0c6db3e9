SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, destination,
       count(shipment_id) AS shipment_count, sum(revenue) AS revenue, avg(weight) AS avg_weight
FROM (
  SELECT *, time_bucket(INTERVAL 10 MINUTES, event_time) - to_minutes(unnest(range(0, 60, 10)))
              AS window_start
  FROM message_events
  WHERE event_time IS NOT NULL
)
GROUP BY window_start, destination
