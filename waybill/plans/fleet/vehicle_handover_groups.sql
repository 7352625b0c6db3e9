WITH RECURSIVE carriers AS (
  SELECT DISTINCT shipment_id, origin, weight, vehicle_id
  FROM shipment_log WHERE vehicle_id IS NOT NULL
), links AS (
  SELECT DISTINCT one.vehicle_id, other.vehicle_id AS neighbour
  FROM carriers AS one JOIN carriers AS other USING (shipment_id, origin, weight)
), reached (vehicle_id, source) AS (
  SELECT vehicle_id, vehicle_id FROM carriers
  UNION
  SELECT neighbour, source FROM reached JOIN links USING (vehicle_id) WHERE source < neighbour
)
SELECT vehicle_id, min(source) AS group_id, count(*) OVER (PARTITION BY min(source)) AS group_size
FROM reached
GROUP BY vehicle_id
