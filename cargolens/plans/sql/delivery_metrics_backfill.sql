WITH ev AS (SELECT * FROM shipment_events
  QUALIFY row_number() OVER (PARTITION BY event_seq ORDER BY processed_at, shipment_id, vehicle_id, warehouse_id, region, latitude, longitude, status, weight_kg, distance_km, is_delayed, created_at, estimated_delivery_hours, actual_delivery_hours, event_timestamp) = 1),
fl AS (SELECT shipment_id, min(event_seq) AS f, max(event_seq) AS l FROM ev GROUP BY shipment_id),
st AS (SELECT a.shipment_id, a.vehicle_id, a.warehouse_id, a.region, a.latitude, a.longitude, b.status,
  a.weight_kg, a.distance_km, b.is_delayed, a.created_at, a.estimated_delivery_hours, b.actual_delivery_hours,
  a.event_timestamp, b.processed_at
  FROM fl JOIN ev a ON a.event_seq = fl.f JOIN ev b ON b.event_seq = fl.l)
SELECT shipment_id, region, status, estimated_delivery_hours, actual_delivery_hours, delay_hours, is_delayed, on_time, processed_at
FROM delivery_records
UNION ALL
SELECT shipment_id, region, status, estimated_delivery_hours, actual_delivery_hours,
  CAST(actual_delivery_hours - estimated_delivery_hours AS DECIMAL(10,2)), is_delayed, NOT is_delayed, TIMESTAMPTZ '2026-05-31 00:00:00+00'
FROM st WHERE NOT EXISTS (SELECT 1 FROM delivery_records d WHERE d.shipment_id = st.shipment_id)
