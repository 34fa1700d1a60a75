WITH ev AS (SELECT * FROM shipment_events
  QUALIFY row_number() OVER (PARTITION BY event_seq ORDER BY processed_at, is_delayed, actual_delivery_hours) = 1)
SELECT count(*) AS total_shipments, count(*) FILTER (WHERE is_delayed) AS delayed_shipments,
  CAST(CASE WHEN (count(*)) > 0 THEN CAST(((20000 * (count(*) FILTER (WHERE NOT is_delayed)) + (count(*))) // (2 * (count(*)))) AS DECIMAL(18,0)) * 0.01 END AS DECIMAL(5,2)) AS on_time_rate,
  CAST(CASE WHEN (count(actual_delivery_hours)) > 0 THEN CAST(sign(sum(actual_delivery_hours)) * ((200 * abs(sum(actual_delivery_hours)) + (count(actual_delivery_hours))) // (2 * (count(actual_delivery_hours)))) AS DECIMAL(18,0)) * 0.01 END AS DECIMAL(10,2)) AS avg_delivery_hours FROM ev
