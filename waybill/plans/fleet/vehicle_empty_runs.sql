WITH following AS (
  SELECT vehicle_id, own.starts, own.pickup, earlier.ends, earlier.drop_off
  FROM log_loads AS own JOIN log_loads AS earlier USING (vehicle_id)
  WHERE (earlier.starts, earlier.shipment_id) < (own.starts, own.shipment_id)
  QUALIFY row_number() OVER (
    PARTITION BY vehicle_id, own.shipment_id
    ORDER BY earlier.ends DESC, earlier.drop_off DESC NULLS LAST
  ) = 1
), runs AS (
  SELECT vehicle_id, sqrt((a.east_km - b.east_km) ^ 2 + (a.north_km - b.north_km) ^ 2) AS km
  FROM following
  LEFT JOIN cities AS a ON a.city = drop_off
  LEFT JOIN cities AS b ON b.city = pickup
  WHERE ends <= starts AND drop_off <> pickup
)
SELECT vehicle_id, count(*) AS empty_runs, coalesce(sum(km) FILTER (isfinite(km)), 0) AS empty_km
FROM runs
GROUP BY vehicle_id
