WITH ev AS (SELECT * FROM shipment_events
  QUALIFY row_number() OVER (PARTITION BY event_seq ORDER BY processed_at, region, event_timestamp, status, estimated_delivery_hours, actual_delivery_hours, distance_km) = 1),
rr AS (SELECT *, time_bucket(INTERVAL 5 MINUTE, timezone('UTC', event_timestamp)) AS ws, (coalesce(status = 'delayed', false) OR coalesce(CAST(actual_delivery_hours AS BIGINT) - estimated_delivery_hours > 2, false)) AS dly
  FROM ev WHERE event_timestamp IS NOT NULL),
routes AS (SELECT region, ws AS window_start, ws + INTERVAL 5 MINUTE AS window_end, count(*) AS total_shipments,
  count(*) FILTER (WHERE dly) AS delayed_shipments, count(*) FILTER (WHERE status = 'delivered') AS delivered_shipments,
  CAST(CASE WHEN (count(actual_delivery_hours)) > 0 THEN CAST(sign(sum(actual_delivery_hours)) * ((200 * abs(sum(actual_delivery_hours)) + (count(actual_delivery_hours))) // (2 * (count(actual_delivery_hours)))) AS DECIMAL(18,0)) * 0.01 END AS DECIMAL(10,2)) AS avg_delivery_hours,
  CAST(CASE WHEN (count(distance_km)) > 0 THEN CAST(sign(sum(CAST(distance_km * 100 AS BIGINT))) * ((2 * abs(sum(CAST(distance_km * 100 AS BIGINT))) + (count(distance_km))) // (2 * (count(distance_km)))) AS DECIMAL(18,0)) * 0.01 END AS DECIMAL(10,2)) AS avg_distance_km,
  CAST(CASE WHEN (count(*)) > 0 THEN CAST(((20000 * (count(*) - count(*) FILTER (WHERE dly)) + (count(*))) // (2 * (count(*)))) AS DECIMAL(18,0)) * 0.01 END AS DECIMAL(5,2)) AS on_time_rate
  FROM rr GROUP BY region, ws)
SELECT region, on_time_rate FROM routes
QUALIFY row_number() OVER (PARTITION BY region ORDER BY window_start DESC) = 1
