WITH lines AS (
  SELECT doc_id, number, line,
         translate(
           trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
         ) AS line_key
  FROM (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
  )
), common AS (
  SELECT line_key FROM lines
  WHERE line_key <> ''
  GROUP BY line_key HAVING count(DISTINCT doc_id) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(common.line_key) AS n_dropped,
       sha256(coalesce(
         string_agg(line, chr(10) ORDER BY number) FILTER (common.line_key IS NULL), ''
       )) AS kept_sha256
FROM lines LEFT JOIN common ON lines.line_key = common.line_key
GROUP BY doc_id
