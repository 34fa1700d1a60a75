WITH ev_s AS (SELECT * FROM shipment_events
  QUALIFY row_number() OVER (PARTITION BY event_seq ORDER BY processed_at, shipment_id, warehouse_id, region, status, is_delayed, created_at, estimated_delivery_hours, actual_delivery_hours) = 1),
fl_s AS (SELECT shipment_id, min(event_seq) AS f, max(event_seq) AS l FROM ev_s GROUP BY shipment_id),
st_s AS (SELECT a.shipment_id, a.vehicle_id, a.warehouse_id, a.region, a.latitude, a.longitude, b.status,
  a.weight_kg, a.distance_km, b.is_delayed, a.created_at, a.estimated_delivery_hours, b.actual_delivery_hours,
  a.event_timestamp, b.processed_at
  FROM fl_s JOIN ev_s a ON a.event_seq = fl_s.f JOIN ev_s b ON b.event_seq = fl_s.l),
sr AS (SELECT *, CAST(actual_delivery_hours AS BIGINT) - estimated_delivery_hours - 2 AS v FROM st_s
  WHERE actual_delivery_hours IS NOT NULL AND created_at > TIMESTAMPTZ '2026-05-31 00:00:00+00' - INTERVAL 24 HOUR),
viol AS (SELECT shipment_id, warehouse_id, region, estimated_delivery_hours AS estimated_hours,
  actual_delivery_hours AS actual_hours, CAST(v AS DECIMAL(10,2)) AS violation_hours,
  CASE WHEN v > 24 THEN 'Critical' WHEN v > 12 THEN 'High' WHEN v > 6 THEN 'Medium' ELSE 'Low' END AS severity
  FROM sr WHERE v > 0),
bw AS (SELECT warehouse_id AS k, count(*) AS n, min(shipment_id) AS f FROM viol WHERE warehouse_id IS NOT NULL GROUP BY 1),
br AS (SELECT region AS k, count(*) AS n, min(shipment_id) AS f FROM viol WHERE region IS NOT NULL GROUP BY 1)
SELECT (SELECT count(*) FROM viol) AS total_violations,
  CASE WHEN (SELECT count(*) FROM sr) > 0 THEN 100.0 * (SELECT count(*) FROM viol) / (SELECT count(*) FROM sr) ELSE 0.0 END AS violation_rate,
  (SELECT k FROM bw ORDER BY n DESC, f LIMIT 1) AS worst_warehouse,
  (SELECT k FROM br ORDER BY n DESC, f LIMIT 1) AS worst_region,
  coalesce((SELECT avg(CAST(violation_hours AS DOUBLE)) FROM viol), 0.0) AS avg_violation_hours,
  (SELECT coalesce(map_from_entries(list(struct_pack(k := k, v := n))), MAP {}) FROM bw) AS violations_by_warehouse,
  (SELECT coalesce(map_from_entries(list(struct_pack(k := k, v := n))), MAP {}) FROM br) AS violations_by_region
