WITH judged AS (
  SELECT time_bucket(INTERVAL 10 SECONDS, event_time) + INTERVAL 10 SECONDS AS window_end,
         epoch(max(event_time) OVER earlier - window_end) AS closed_for
  FROM message_events
  WHERE event_time IS NOT NULL
  WINDOW earlier AS (ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT delay_seconds, count(window_end) AS lost_events,
       100 * lost_events / (SELECT nullif(count(*), 0) FROM judged) AS lost_pct,
       count(DISTINCT window_end) AS affected_windows
FROM (SELECT unnest([10, 60, 600, 3600, 86400]) AS delay_seconds)
LEFT JOIN judged ON closed_for >= delay_seconds
GROUP BY delay_seconds
