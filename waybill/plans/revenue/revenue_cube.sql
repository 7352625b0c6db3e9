SELECT grouping(origin, destination, priority)::INT AS rolled_up, origin, destination, priority,
       count(*) AS shipments, sum(revenue) AS revenue, avg(weight) AS avg_weight
FROM log_shipments
GROUP BY CUBE (origin, destination, priority)
HAVING count(*) > 0
