SELECT destination, count(*) AS logged_rows,
       count(shipment_id) AS shipment_count, sum(revenue) AS revenue, avg(weight) AS avg_weight
FROM decoded_messages
GROUP BY destination
