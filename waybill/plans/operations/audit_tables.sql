WITH built (table_name, row_count) AS (
  SELECT 'shipments', count(*) FROM shipment_log
  UNION ALL SELECT 'kpis', 1
  UNION ALL SELECT 'city_metrics', count(DISTINCT [destination]) FROM shipment_log
  UNION ALL SELECT 'status_metrics', count(DISTINCT [status]) FROM shipment_log
  UNION ALL SELECT 'vehicle_metrics', 1
  UNION ALL
  SELECT 'high_priority_metrics', count(DISTINCT [destination])
  FROM shipment_log WHERE priority = 'High'
  UNION ALL
  SELECT 'windowed_metrics',
         count(DISTINCT (time_bucket(INTERVAL 10 SECONDS, event_time), destination))
  FROM log_events WHERE event_time IS NOT NULL
)
SELECT 'after' AS phase, table_name, row_count > 0 AS present, row_count FROM built
UNION ALL
SELECT 'before', table_name, false, 0 FROM built
