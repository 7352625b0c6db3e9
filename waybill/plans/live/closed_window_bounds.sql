-- The closed windows, counted without and with the events that came after they had closed.
SELECT strftime(starts, '%Y-%m-%d %H:%M:%S') AS window_start,
       strftime(starts + INTERVAL 10 SECONDS, '%Y-%m-%d %H:%M:%S') AS window_end,
       destination,
       count(shipment_id) FILTER (NOT late) AS least_count,
       count(shipment_id) AS greatest_count,
       avg(weight) AS avg_weight,
       bool_or(late) AS any_late,
       bool_and(late) AS all_late
FROM (
  SELECT *, time_bucket(INTERVAL 10 SECONDS, event_time) AS starts,
         max(event_time) OVER (ORDER BY msg_offset) >= starts + INTERVAL 20 SECONDS AS late
  FROM message_events
)
WHERE starts + INTERVAL 20 SECONDS <= (SELECT max(event_time) FROM message_events)
GROUP BY starts, destination
