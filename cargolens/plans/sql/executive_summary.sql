WITH ev AS (SELECT * FROM shipment_events
  QUALIFY row_number() OVER (PARTITION BY event_seq ORDER BY processed_at, is_delayed, actual_delivery_hours) = 1)
SELECT count(*) AS total_shipments,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE is_delayed) END AS delayed_shipments,
  CAST(CASE WHEN (count(*)) > 0 THEN CAST(((20000 * (count(*) FILTER (WHERE NOT is_delayed)) + (count(*))) // (2 * (count(*)))) AS DECIMAL(18,0)) * 0.01 END AS DECIMAL(5,2)) AS on_time_rate,
  (SELECT count(*) FROM violation_log WHERE created_at > TIMESTAMPTZ '2026-05-31 00:00:00+00' - INTERVAL 24 HOUR) AS sla_violations_24h FROM ev
