WITH stretches AS (
  SELECT vehicle_id, count(*) FILTER (step = 1) AS loads,
         sum(sum(step)) OVER in_order AS on_board,
         epoch(lead(instant) OVER in_order - instant) / 3600 AS lasts
  FROM (
    SELECT vehicle_id, unnest([starts, ends]) AS instant, unnest([1, -1]) AS step FROM log_loads
  )
  GROUP BY vehicle_id, instant
  WINDOW in_order AS (PARTITION BY vehicle_id ORDER BY instant)
)
SELECT vehicle_id, count(vehicles.vehicle_id) > 0 AS registered,
       coalesce(sum(loads), 0)::BIGINT AS loads,
       coalesce(sum(lasts) FILTER (on_board > 0), 0) AS busy_hours,
       busy_hours / (
         SELECT nullif(epoch(max(event_time) - min(event_time)) / 3600, 0) FROM log_events
       ) AS utilization
FROM vehicles FULL JOIN stretches USING (vehicle_id)
GROUP BY 1
