WITH ev_h AS (SELECT * FROM shipment_events
  QUALIFY row_number() OVER (PARTITION BY event_seq ORDER BY processed_at, shipment_id, warehouse_id, region, status, is_delayed, created_at, estimated_delivery_hours, actual_delivery_hours) = 1),
fl_h AS (SELECT shipment_id, min(event_seq) AS f, max(event_seq) AS l FROM ev_h GROUP BY shipment_id),
st_h AS (SELECT a.shipment_id, a.vehicle_id, a.warehouse_id, a.region, a.latitude, a.longitude, b.status,
  a.weight_kg, a.distance_km, b.is_delayed, a.created_at, a.estimated_delivery_hours, b.actual_delivery_hours,
  a.event_timestamp, b.processed_at
  FROM fl_h JOIN ev_h a ON a.event_seq = fl_h.f JOIN ev_h b ON b.event_seq = fl_h.l),
hr AS (SELECT * FROM st_h WHERE created_at > TIMESTAMPTZ '2026-05-31 00:00:00+00' - INTERVAL 24 HOUR),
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
  ELSE 'Operating normally' END AS reason FROM hm)
SELECT (SELECT count(*) FROM risk_scores WHERE risk_score >= 80) AS critical_risk,
  (SELECT count(*) FROM health WHERE bottleneck) AS bottlenecks,
  (SELECT count(*) FROM alert_log WHERE resolved = false) AS active_alerts
