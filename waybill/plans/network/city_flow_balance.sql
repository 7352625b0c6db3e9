SELECT city, zone_name,
       count(*) FILTER (origin = city) AS outbound,
       coalesce(sum(weight) FILTER (origin = city), 0) AS outbound_kg,
       count(*) FILTER (destination = city) AS inbound,
       coalesce(sum(weight) FILTER (destination = city), 0) AS inbound_kg,
       inbound_kg - outbound_kg AS net_kg
FROM cities
LEFT JOIN (
  SELECT * FROM log_shipments
  WHERE origin <> destination
    AND origin IN (SELECT city FROM cities) AND destination IN (SELECT city FROM cities)
) ON city IN (origin, destination)
GROUP BY city, zone_name
