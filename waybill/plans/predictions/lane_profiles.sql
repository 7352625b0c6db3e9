-- The rows of lane_segments without the segment.
SELECT origin, destination, count(*) AS events, avg(weight) AS avg_weight,
       count(*) FILTER (priority = 'High') / count(*) AS high_share
FROM shipment_log
WHERE weight BETWEEN 10 AND 1500
  AND origin IN (SELECT city FROM cities) AND destination IN (SELECT city FROM cities)
GROUP BY ALL
