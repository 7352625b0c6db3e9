SELECT *,
       sum(revenue) OVER (by_day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
         AS revenue_7d,
       sum(revenue) OVER by_day AS revenue_to_date
FROM (
  SELECT destination, first_time::DATE AS booking_date, count(*) AS shipments,
         coalesce(sum(revenue), 0) AS revenue
  FROM log_shipments
  WHERE first_time IS NOT NULL
  GROUP BY ALL
)
WINDOW by_day AS (PARTITION BY destination ORDER BY booking_date)
