WITH ev AS (SELECT * FROM shipment_events
  QUALIFY row_number() OVER (PARTITION BY event_seq ORDER BY processed_at, event_timestamp) = 1)
SELECT strftime(timezone('UTC', event_timestamp), '%H:00') AS hour, count(*) AS count
FROM ev WHERE event_timestamp > TIMESTAMPTZ '2026-05-31 00:00:00+00' - INTERVAL 24 HOUR GROUP BY 1 ORDER BY 1
