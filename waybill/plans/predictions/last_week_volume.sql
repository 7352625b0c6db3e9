-- The rows of volume_forecast without the forecast.
SELECT city AS destination, hour_start, count(log_id) AS actual
FROM (
  SELECT city, (SELECT date_trunc('hour', max(event_time)) FROM log_events)
                 - to_hours(unnest(range(1, 169))) AS hour_start
  FROM cities
)
LEFT JOIN log_events ON destination = city AND date_trunc('hour', event_time) = hour_start
WHERE hour_start IS NOT NULL GROUP BY city, hour_start
