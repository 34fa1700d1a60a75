WITH ev_r AS (SELECT * FROM shipment_events
  QUALIFY row_number() OVER (PARTITION BY event_seq ORDER BY processed_at, shipment_id, warehouse_id, region, status, is_delayed, created_at, estimated_delivery_hours, actual_delivery_hours) = 1),
fl_r AS (SELECT shipment_id, min(event_seq) AS f, max(event_seq) AS l FROM ev_r GROUP BY shipment_id),
st_r AS (SELECT a.shipment_id, a.vehicle_id, a.warehouse_id, a.region, a.latitude, a.longitude, b.status,
  a.weight_kg, a.distance_km, b.is_delayed, a.created_at, a.estimated_delivery_hours, b.actual_delivery_hours,
  a.event_timestamp, b.processed_at
  FROM fl_r JOIN ev_r a ON a.event_seq = fl_r.f JOIN ev_r b ON b.event_seq = fl_r.l),
hr AS (SELECT * FROM st_r WHERE created_at > TIMESTAMPTZ '2026-05-31 00:00:00+00' - INTERVAL 24 HOUR),
hg AS (SELECT warehouse_id, count(*) AS total, count(*) FILTER (WHERE is_delayed) AS d,
  sum(estimated_delivery_hours) AS es, count(estimated_delivery_hours) AS en FROM hr GROUP BY warehouse_id),
hc AS (SELECT g.*, coalesce(w.capacity, 100) AS cap FROM hg g LEFT JOIN warehouses w ON w.warehouse_id = g.warehouse_id),
hm AS (SELECT *, CAST(CASE WHEN (total) > 0 THEN CAST(((20000 * (d) + (total)) // (2 * (total))) AS DECIMAL(18,0)) * 0.01 END AS DECIMAL(5,2)) AS rate, coalesce(CAST(CASE WHEN (en) > 0 THEN CAST(sign(es) * ((200 * abs(es) + (en)) // (2 * (en))) AS DECIMAL(18,0)) * 0.01 END AS DECIMAL(10,2)), 0) AS hrs,
  en > 0 AND es > 4 * en AS f_h, 100 * d > 15 * total AS f_r, cap > 0 AND 100 * total > 85 * cap AS f_v FROM hc),
health AS (SELECT warehouse_id, total AS total_shipments, CAST(rate AS DECIMAL(5,2)) AS delay_rate,
  CAST(hrs AS DECIMAL(10,2)) AS avg_processing_hours, CAST(cap AS INTEGER) AS capacity,
  CAST(CASE WHEN cap > 0 THEN CAST((200 * total + cap) // (2 * cap) AS DECIMAL(18,0)) * 0.01 ELSE 0 END AS DECIMAL(18,2)) AS volume_ratio,
  f_h OR f_r OR f_v AS bottleneck,
  CASE WHEN f_r THEN 'Critical' WHEN f_h THEN 'High' WHEN f_v THEN 'Medium' ELSE 'Low' END AS severity,
  CASE WHEN f_h OR f_r OR f_v THEN concat_ws('; ',
    CASE WHEN f_h THEN 'Avg processing time ' || CAST(CAST(hrs AS DECIMAL(10,2)) AS VARCHAR) || 'h exceeds 4h' END,
    CASE WHEN f_r THEN 'Delay rate ' || CAST(CAST(rate AS DECIMAL(5,2)) AS VARCHAR) || '% exceeds 15%' END,
    CASE WHEN f_v THEN 'Volume ' || CAST(total AS VARCHAR) || ' at ' || CAST((100 * total) // cap AS VARCHAR) || '% capacity' END)
  ELSE 'Operating normally' END AS reason FROM hm),
pr AS (SELECT * FROM st_r WHERE created_at > TIMESTAMPTZ '2026-05-31 00:00:00+00' - INTERVAL 24 HOUR),
perf AS (SELECT region, count(*) AS total_shipments, count(*) FILTER (WHERE status = 'delivered') AS delivered,
  count(*) FILTER (WHERE status = 'delayed') AS delayed, count(*) FILTER (WHERE status = 'in_transit') AS in_transit,
  CAST(CASE WHEN (count(*)) > 0 THEN CAST(((20000 * (count(*) FILTER (WHERE status = 'delivered')) + (count(*))) // (2 * (count(*)))) AS DECIMAL(18,0)) * 0.01 END AS DECIMAL(5,2)) AS on_time_rate,
  CAST(coalesce(CAST(CASE WHEN (count(*) FILTER (WHERE actual_delivery_hours IS NOT NULL AND actual_delivery_hours <> 0)) > 0 THEN CAST(sign(sum(actual_delivery_hours) FILTER (WHERE actual_delivery_hours IS NOT NULL AND actual_delivery_hours <> 0)) * ((200 * abs(sum(actual_delivery_hours) FILTER (WHERE actual_delivery_hours IS NOT NULL AND actual_delivery_hours <> 0)) + (count(*) FILTER (WHERE actual_delivery_hours IS NOT NULL AND actual_delivery_hours <> 0))) // (2 * (count(*) FILTER (WHERE actual_delivery_hours IS NOT NULL AND actual_delivery_hours <> 0)))) AS DECIMAL(18,0)) * 0.01 END AS DECIMAL(10,2)), 0) AS DECIMAL(10,2)) AS avg_delivery_hours
  FROM pr GROUP BY region),
lastev AS (SELECT * FROM shipment_events
  QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY event_seq DESC, processed_at, warehouse_id, region,
    status, distance_km, estimated_delivery_hours, actual_delivery_hours) = 1),
nb AS (SELECT total_shipments > 100 AS busy FROM perf WHERE region = 'north'),
rs AS (SELECT e.shipment_id, CAST(least(100, CASE WHEN coalesce(distance_km > 1000 AND status = 'in_transit', false) THEN 30 ELSE 0 END + CASE WHEN coalesce(h.delay_rate > 20, false) THEN 25 ELSE 0 END + CASE WHEN coalesce(lower(e.region) = 'north' AND nb.busy, false) THEN 20 ELSE 0 END + CASE WHEN coalesce(coalesce(e.actual_delivery_hours IS NOT NULL AND e.estimated_delivery_hours IS NOT NULL AND e.estimated_delivery_hours <> 0 AND CAST(e.actual_delivery_hours AS BIGINT) - e.estimated_delivery_hours > 2, false), false) THEN 35 ELSE 0 END + CASE WHEN coalesce(e.estimated_delivery_hours < 5 AND distance_km > 800, false) THEN 25 ELSE 0 END) AS INTEGER) AS risk_score,
  list_filter([CASE WHEN coalesce(distance_km > 1000 AND status = 'in_transit', false) THEN 'Long-distance shipment in transit' END, CASE WHEN coalesce(h.delay_rate > 20, false) THEN 'Warehouse ' || e.warehouse_id || ' delay rate ' || CAST(h.delay_rate AS VARCHAR) || '%' END, CASE WHEN coalesce(lower(e.region) = 'north' AND nb.busy, false) THEN 'High volume in north region' END, CASE WHEN coalesce(coalesce(e.actual_delivery_hours IS NOT NULL AND e.estimated_delivery_hours IS NOT NULL AND e.estimated_delivery_hours <> 0 AND CAST(e.actual_delivery_hours AS BIGINT) - e.estimated_delivery_hours > 2, false), false) THEN 'Shipment already delayed' END, CASE WHEN coalesce(e.estimated_delivery_hours < 5 AND distance_km > 800, false) THEN 'Unrealistic SLA (short time, long distance)' END], lambda x: x IS NOT NULL) AS rules_triggered
  FROM lastev e LEFT JOIN health h ON h.warehouse_id = e.warehouse_id LEFT JOIN nb ON true),
risk AS (SELECT shipment_id, risk_score, CASE WHEN risk_score >= 80 THEN 'Critical' WHEN risk_score >= 60 THEN 'High' WHEN risk_score >= 30 THEN 'Medium' ELSE 'Low' END AS risk_level,
  CASE WHEN len(rules_triggered) > 0 THEN array_to_string(rules_triggered, '; ') ELSE 'No risk factors detected' END AS reason,
  rules_triggered FROM rs),
dv AS (SELECT count(*) AS n, count(*) FILTER (WHERE is_delayed) AS d FROM st_r),
ps AS (SELECT * FROM region_snapshots WHERE calculated_at < TIMESTAMPTZ '2026-05-31 00:00:00+00' AND on_time_rate IS NOT NULL),
prevsnap AS (SELECT ps.region, max(ps.on_time_rate) AS previous_rate FROM ps
  JOIN (SELECT region, max(calculated_at) AS mt FROM ps GROUP BY region) m ON m.region = ps.region AND m.mt = ps.calculated_at
  GROUP BY ps.region),
alerts AS (
  SELECT 'delayed_shipment' AS type, CASE WHEN 100 * d > 20 * n THEN 'Critical' WHEN 100 * d > 10 * n THEN 'High' ELSE 'Medium' END AS severity,
    'Delayed shipments (' || CAST(d AS VARCHAR) || ') exceed threshold (10)' AS message,
    NULL::VARCHAR AS shipment_id, NULL::VARCHAR AS warehouse_id, NULL::VARCHAR AS region FROM dv WHERE d > 10
  UNION ALL SELECT 'warehouse_bottleneck', severity, 'Warehouse ' || coalesce(warehouse_id, 'null') || ' has bottleneck: ' || severity || ' severity',
    NULL, warehouse_id, NULL FROM health WHERE severity IN ('High', 'Critical')
  UNION ALL SELECT 'critical_risk', 'Critical', 'Shipment ' || shipment_id || ' has critical risk score: ' || CAST(risk_score AS VARCHAR),
    shipment_id, NULL, NULL FROM risk WHERE risk_score >= 80
  UNION ALL SELECT 'region_performance', 'High', 'Region ' || p.region || ' on-time rate dropped from ' || CAST(CAST(s.previous_rate AS DECIMAL(5,2)) AS VARCHAR)
    || '% to ' || CAST(p.on_time_rate AS VARCHAR) || '%', NULL, NULL, p.region
    FROM perf p JOIN prevsnap s ON s.region = p.region WHERE s.previous_rate - p.on_time_rate > 15)
SELECT type, severity, message, shipment_id, warehouse_id, region, TIMESTAMPTZ '2026-05-31 00:00:00+00' AS created_at, false AS resolved, NULL::TIMESTAMPTZ AS resolved_at FROM alerts a
WHERE NOT EXISTS (SELECT 1 FROM alert_log l WHERE l.resolved = false AND l.type = a.type AND l.severity = a.severity
  AND l.shipment_id IS NOT DISTINCT FROM a.shipment_id AND l.warehouse_id IS NOT DISTINCT FROM a.warehouse_id
  AND l.region IS NOT DISTINCT FROM a.region)
