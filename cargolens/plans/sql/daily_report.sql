WITH ev AS (SELECT * FROM shipment_events
  QUALIFY row_number() OVER (PARTITION BY event_seq ORDER BY processed_at, shipment_id, vehicle_id, warehouse_id, region, latitude, longitude, status, weight_kg, distance_km, is_delayed, created_at, estimated_delivery_hours, actual_delivery_hours, event_timestamp) = 1)
SELECT event_seq, shipment_id, vehicle_id, warehouse_id, region, latitude, longitude, status, weight_kg, distance_km, is_delayed, created_at, estimated_delivery_hours, actual_delivery_hours, event_timestamp, processed_at FROM ev WHERE event_timestamp > TIMESTAMPTZ '2026-05-31 00:00:00+00' - INTERVAL 24 HOUR
