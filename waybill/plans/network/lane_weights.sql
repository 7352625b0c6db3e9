-- The weighted edges on which hub_rank runs.
SELECT origin, destination, count(DISTINCT shipment_id) FROM shipment_log
WHERE origin <> destination
  AND origin IN (SELECT city FROM cities) AND destination IN (SELECT city FROM cities)
GROUP BY ALL
