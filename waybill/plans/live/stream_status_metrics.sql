SELECT status, count(*) AS "count"
FROM decoded_messages
GROUP BY status
