SELECT date_trunc('hour', arrived_at) AS arrival_hour, count(*) AS messages,
       count(behind) AS timed, count(*) FILTER (behind > 10) AS delayed,
       quantile_cont(behind, 0.5) AS median_lag, quantile_cont(behind, 0.99) AS p99_lag,
       max(behind) AS max_lag
FROM (SELECT arrived_at, epoch(arrived_at - event_time) AS behind FROM message_events)
GROUP BY arrival_hour
