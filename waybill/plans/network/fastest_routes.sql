WITH RECURSIVE trips AS (
  SELECT departure.origin, departure.destination,
         epoch_us(out_for_delivery_at) - epoch_us(event_time) AS micros
  FROM log_events AS departure JOIN log_shipments USING (shipment_id)
  WHERE departure.stage = 2 AND event_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY event_time, log_id) = 1
), lanes AS (
  SELECT origin, destination, quantile_cont(micros, 0.5) AS micros
  FROM trips
  WHERE micros > 0 AND origin <> destination
    AND origin IN (SELECT city FROM cities) AND destination IN (SELECT city FROM cities)
  GROUP BY origin, destination
), chains (origin, destination, legs, micros) AS (
  SELECT origin, destination, 1, micros FROM lanes
  UNION ALL
  SELECT chains.origin, lanes.destination, legs + 1, min(chains.micros + lanes.micros)
  FROM chains JOIN lanes ON chains.destination = lanes.origin
  WHERE legs < (SELECT count(*) FROM cities)
  GROUP BY ALL
)
SELECT origin, destination, chains.micros / 1e6 AS best_seconds, legs,
       lanes.micros / 1e6 AS direct_seconds
FROM chains LEFT JOIN lanes USING (origin, destination)
WHERE origin <> destination
QUALIFY row_number() OVER (PARTITION BY origin, destination ORDER BY chains.micros, legs) = 1
