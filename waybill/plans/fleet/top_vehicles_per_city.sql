SELECT destination,
       row_number() OVER (PARTITION BY destination ORDER BY shipments DESC, vehicle_id)::INT
         AS "position",
       vehicle_id, shipments,
       shipments / sum(shipments) OVER (PARTITION BY destination) AS "share"
FROM (
  SELECT destination, vehicle_id, count(DISTINCT shipment_id) AS shipments
  FROM shipment_log
  WHERE destination IS NOT NULL AND vehicle_id IS NOT NULL AND shipment_id IS NOT NULL
  GROUP BY destination, vehicle_id
)
QUALIFY "position" <= 10
