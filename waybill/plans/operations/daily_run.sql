WITH everything AS (
  SELECT shipment_id, destination, vehicle_id, priority, revenue, status, event_time
  FROM message_events
  UNION ALL
  SELECT shipment_id, destination, vehicle_id, priority,
         round(weight * CASE WHEN priority = 'High' THEN 15 ELSE 10 END, 2),
         'Shipment Created', booked_at
  FROM shipment_bookings
), audited (table_name, row_count, count_total, revenue_total) AS (
  SELECT 'shipments', count(*), count(*), sum(revenue) FROM everything
  UNION ALL
  SELECT 'kpis', 1, count(shipment_id), sum(revenue) FROM everything
  UNION ALL
  SELECT 'city_metrics', count(DISTINCT [destination]), count(shipment_id), sum(revenue)
  FROM everything
  UNION ALL
  SELECT 'status_metrics', count(DISTINCT [status]), count(*), NULL FROM everything
  UNION ALL
  SELECT 'vehicle_metrics', 1, count(DISTINCT [vehicle_id]), NULL FROM everything
  UNION ALL
  SELECT 'high_priority_metrics', count(DISTINCT [destination]), count(shipment_id), NULL
  FROM everything WHERE priority = 'High'
  UNION ALL
  SELECT 'windowed_metrics',
         count(DISTINCT (time_bucket(INTERVAL 10 SECONDS, event_time), destination)),
         count(shipment_id), NULL
  FROM everything WHERE event_time IS NOT NULL
)
SELECT table_name, row_count > 0 AS present, row_count, count_total, revenue_total
FROM audited
