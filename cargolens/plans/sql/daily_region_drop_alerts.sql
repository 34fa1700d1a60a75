WITH ev_p AS (SELECT * FROM shipment_events
  QUALIFY row_number() OVER (PARTITION BY event_seq ORDER BY processed_at, shipment_id, warehouse_id, region, status, is_delayed, created_at, estimated_delivery_hours, actual_delivery_hours) = 1),
fl_p AS (SELECT shipment_id, min(event_seq) AS f, max(event_seq) AS l FROM ev_p GROUP BY shipment_id),
st_p AS (SELECT a.shipment_id, a.vehicle_id, a.warehouse_id, a.region, a.latitude, a.longitude, b.status,
  a.weight_kg, a.distance_km, b.is_delayed, a.created_at, a.estimated_delivery_hours, b.actual_delivery_hours,
  a.event_timestamp, b.processed_at
  FROM fl_p JOIN ev_p a ON a.event_seq = fl_p.f JOIN ev_p b ON b.event_seq = fl_p.l),
cut AS (SELECT *, CASE WHEN date_trunc('day', timezone('UTC', created_at)) = timezone('UTC', created_at) THEN timezone('UTC', created_at)
  ELSE date_trunc('day', timezone('UTC', created_at)) + INTERVAL 1 DAY END AS as_of FROM st_p WHERE created_at IS NOT NULL),
day AS (SELECT as_of, region, count(*) AS total_shipments, count(*) FILTER (WHERE status = 'delivered') AS delivered,
  count(*) FILTER (WHERE status = 'delayed') AS delayed, count(*) FILTER (WHERE status = 'in_transit') AS in_transit,
  CAST(CASE WHEN (count(*)) > 0 THEN CAST(((20000 * (count(*) FILTER (WHERE status = 'delivered')) + (count(*))) // (2 * (count(*)))) AS DECIMAL(18,0)) * 0.01 END AS DECIMAL(5,2)) AS on_time_rate,
  CAST(coalesce(CAST(CASE WHEN (count(*) FILTER (WHERE actual_delivery_hours IS NOT NULL AND actual_delivery_hours <> 0)) > 0 THEN CAST(sign(sum(actual_delivery_hours) FILTER (WHERE actual_delivery_hours IS NOT NULL AND actual_delivery_hours <> 0)) * ((200 * abs(sum(actual_delivery_hours) FILTER (WHERE actual_delivery_hours IS NOT NULL AND actual_delivery_hours <> 0)) + (count(*) FILTER (WHERE actual_delivery_hours IS NOT NULL AND actual_delivery_hours <> 0))) // (2 * (count(*) FILTER (WHERE actual_delivery_hours IS NOT NULL AND actual_delivery_hours <> 0)))) AS DECIMAL(18,0)) * 0.01 END AS DECIMAL(10,2)), 0) AS DECIMAL(10,2)) AS avg_delivery_hours
  FROM cut WHERE as_of BETWEEN TIMESTAMP '2026-05-02 00:00:00' AND TIMESTAMP '2026-05-31 00:00:00' GROUP BY as_of, region)
SELECT d.as_of, d.region, p.on_time_rate AS previous_rate, d.on_time_rate AS current_rate,
  'region_performance' AS type, 'High' AS severity,
  'Region ' || d.region || ' on-time rate dropped from ' || CAST(p.on_time_rate AS VARCHAR) || '% to ' || CAST(d.on_time_rate AS VARCHAR) || '%' AS message
FROM day d JOIN day p ON p.region = d.region AND p.as_of = d.as_of - INTERVAL 1 DAY
WHERE d.region IS NOT NULL AND p.on_time_rate - d.on_time_rate > 15
