WITH known AS (
  SELECT kind, nfc_normalize(lower(trim(name, ' '))) AS plain, min(name) AS name
  FROM (
    SELECT 'city' AS kind, city AS name FROM cities
    UNION ALL SELECT 'priority', unnest(['High', 'Medium', 'Low'])
    UNION ALL SELECT 'status', unnest([
      'Shipment Created', 'Vehicle Assigned', 'In Transit', 'Out for Delivery', 'Delivered'
    ])
  )
  GROUP BY kind, plain HAVING count(*) = 1
), spelled AS (
  SELECT log_id,
         translate(nullif(trim(shipment_id, ' '), ''), letters, upper(letters)) AS shipment_id,
         CASE WHEN trim(origin, ' ') <> '' THEN coalesce(o.name, origin) END AS origin,
         CASE WHEN trim(destination, ' ') <> '' THEN coalesce(d.name, destination) END
           AS destination,
         translate(nullif(trim(vehicle_id, ' '), ''), letters, upper(letters)) AS vehicle_id,
         weight,
         CASE WHEN trim(priority, ' ') <> '' THEN coalesce(p.name, priority) END AS priority,
         revenue,
         CASE WHEN trim(status, ' ') <> '' THEN coalesce(s.name, status) END AS status,
         CASE WHEN trim("timestamp", ' ') <> ''
              THEN coalesce(strftime(event_time, '%Y-%m-%d %H:%M:%S'), "timestamp") END
           AS "timestamp"
  FROM (SELECT *, 'abcdefghijklmnopqrstuvwxyz' AS letters FROM log_events)
  LEFT JOIN known AS o ON o.kind = 'city' AND o.plain = nfc_normalize(lower(trim(origin, ' ')))
  LEFT JOIN known AS d ON d.kind = 'city' AND d.plain = nfc_normalize(lower(trim(destination, ' ')))
  LEFT JOIN known AS p ON p.kind = 'priority' AND p.plain = lower(trim(priority, ' '))
  LEFT JOIN known AS s ON s.kind = 'status' AND s.plain = lower(trim(status, ' '))
), agreed AS (
  SELECT shipment_id,
         CASE WHEN count(DISTINCT COLUMNS(* EXCLUDE shipment_id)) = 1
              THEN min(COLUMNS(* EXCLUDE shipment_id)) END
  FROM spelled GROUP BY shipment_id
), repaired AS (
  SELECT s.log_id, shipment_id,
         coalesce(s.origin, a.origin) AS origin,
         coalesce(s.destination, a.destination) AS destination,
         coalesce(s.vehicle_id, a.vehicle_id) AS vehicle_id,
         coalesce(s.weight, a.weight) AS weight,
         coalesce(s.priority, a.priority) AS priority,
         coalesce(s.revenue, a.revenue) AS revenue,
         s.status, s."timestamp"
  FROM spelled AS s LEFT JOIN agreed AS a USING (shipment_id)
)
SELECT r.*,
       concat_ws(
         ',',
         CASE WHEN r.destination IS DISTINCT FROM l.destination THEN 'destination' END,
         CASE WHEN r.origin IS DISTINCT FROM l.origin THEN 'origin' END,
         CASE WHEN r.priority IS DISTINCT FROM l.priority THEN 'priority' END,
         CASE WHEN r.revenue IS DISTINCT FROM l.revenue THEN 'revenue' END,
         CASE WHEN r.shipment_id IS DISTINCT FROM l.shipment_id THEN 'shipment_id' END,
         CASE WHEN r.status IS DISTINCT FROM l.status THEN 'status' END,
         CASE WHEN r."timestamp" IS DISTINCT FROM l."timestamp" THEN 'timestamp' END,
         CASE WHEN r.vehicle_id IS DISTINCT FROM l.vehicle_id THEN 'vehicle_id' END,
         CASE WHEN r.weight IS DISTINCT FROM l.weight THEN 'weight' END
       ) AS changed_fields
FROM repaired AS r JOIN shipment_log AS l USING (log_id)
