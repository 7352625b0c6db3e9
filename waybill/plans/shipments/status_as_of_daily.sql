WITH used AS (
  SELECT * FROM log_events WHERE shipment_id IS NOT NULL AND event_time IS NOT NULL
), standings AS (
  SELECT snapshot_date, status, revenue
  FROM (SELECT DISTINCT event_time::DATE AS snapshot_date FROM used)
  JOIN used ON event_time <= snapshot_date + INTERVAL 9 HOURS
  QUALIFY row_number() OVER (
    PARTITION BY snapshot_date, shipment_id
    ORDER BY event_time DESC, stage DESC NULLS LAST, log_id DESC
  ) = 1
)
SELECT snapshot_date, status, count(*) AS shipments, sum(revenue) AS revenue
FROM standings
GROUP BY snapshot_date, status
