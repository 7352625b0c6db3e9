WITH marked AS (
  SELECT vehicle_id, event_time, status,
         event_time > lag(event_time) OVER in_order + INTERVAL 30 MINUTES AS after_gap
  FROM message_events
  WHERE vehicle_id IS NOT NULL AND event_time IS NOT NULL
  WINDOW in_order AS (PARTITION BY vehicle_id ORDER BY event_time)
), numbered AS (
  SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY vehicle_id ORDER BY event_time) AS gaps
  FROM marked
)
SELECT vehicle_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS events, count(*) FILTER (status = 'Delivered') AS deliveries
FROM numbered
GROUP BY vehicle_id, gaps
