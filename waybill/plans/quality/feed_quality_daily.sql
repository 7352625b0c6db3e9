SELECT event_date, field_name, count(*) AS row_count,
       count(*) FILTER (cell IS NULL) AS null_count,
       count(*) FILTER (cell = '') AS empty_count,
       count(DISTINCT cell) AS distinct_count
FROM (
  -- Adding zero turns a negative zero into the plain one.
  SELECT event_time::DATE AS event_date, shipment_id, origin, destination, vehicle_id,
         (weight + 0.0)::VARCHAR AS weight, priority, (revenue + 0.0)::VARCHAR AS revenue,
         status, "timestamp"
  FROM log_events
) UNPIVOT INCLUDE NULLS (
  cell FOR field_name IN (
    shipment_id, origin, destination, vehicle_id, weight, priority, revenue, status, "timestamp"
  )
)
GROUP BY event_date, field_name
