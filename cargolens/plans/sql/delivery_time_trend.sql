WITH ev AS (SELECT * FROM shipment_events
  QUALIFY row_number() OVER (PARTITION BY event_seq ORDER BY processed_at, event_timestamp, actual_delivery_hours) = 1)
SELECT date_trunc('minute', timezone('UTC', event_timestamp)) AS time,
  CAST(CASE WHEN (count(*)) > 0 THEN CAST(sign(sum(actual_delivery_hours)) * ((200 * abs(sum(actual_delivery_hours)) + (count(*))) // (2 * (count(*)))) AS DECIMAL(18,0)) * 0.01 END AS DECIMAL(10,2)) AS avg_delivery_hours
FROM ev WHERE actual_delivery_hours IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY 1
