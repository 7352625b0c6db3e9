SELECT status, count(*) AS "count", count(*) AS logged_rows, sum(revenue) AS logged_revenue
FROM decoded_messages
GROUP BY status
