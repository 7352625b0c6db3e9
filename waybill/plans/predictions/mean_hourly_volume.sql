-- The flat forecast that volume_forecast has to beat.
SELECT destination, count(*) / 336 AS baseline FROM log_events
WHERE date_diff('hour', event_time, (SELECT max(event_time) FROM log_events))
      BETWEEN 169 AND 504
GROUP BY destination
