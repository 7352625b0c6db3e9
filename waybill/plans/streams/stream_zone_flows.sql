SELECT leaving.zone_name AS origin_zone, arriving.zone_name AS destination_zone,
       vehicles.vehicle_id IS NOT NULL AS registered,
       count(*) AS events, sum(revenue) AS revenue, avg(weight) AS avg_weight
FROM decoded_messages
LEFT JOIN cities AS leaving ON origin = leaving.city
LEFT JOIN cities AS arriving ON destination = arriving.city
LEFT JOIN vehicles ON decoded_messages.vehicle_id = vehicles.vehicle_id
GROUP BY ALL
