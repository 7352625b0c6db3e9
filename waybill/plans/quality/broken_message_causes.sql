SELECT arrived_at::DATE AS arrival_date,
       CASE WHEN "value" IS NULL THEN 'missing'
            WHEN body IS NULL THEN 'not_utf8'
            WHEN regexp_full_match(body, '\s*') THEN 'empty'
            WHEN json_valid(body) THEN 'not_an_object'
            WHEN regexp_matches(body, '^\s*\{') THEN 'damaged_object'
            ELSE 'not_json' END AS cause,
       count(*) AS messages, min(msg_offset) AS first_offset
FROM (SELECT *, try(decode("value")) AS body FROM shipment_messages)
WHERE msg_offset IN (SELECT msg_offset FROM decoded_messages WHERE payload IS NULL)
GROUP BY ALL
