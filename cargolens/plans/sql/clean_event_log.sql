WITH ev AS (SELECT * FROM shipment_events
  QUALIFY row_number() OVER (PARTITION BY event_seq ORDER BY processed_at, shipment_id, vehicle_id, warehouse_id, region, latitude, longitude, status, weight_kg, distance_km, is_delayed, created_at, estimated_delivery_hours, actual_delivery_hours, event_timestamp) = 1),
clean AS (SELECT * REPLACE (
  nullif(upper(regexp_replace(warehouse_id, '^[\x09-\x0D\x{85}\p{Z}]+|[\x09-\x0D\x{85}\p{Z}]+$', '', 'g')), '') AS warehouse_id,
  nullif(lower(regexp_replace(region, '^[\x09-\x0D\x{85}\p{Z}]+|[\x09-\x0D\x{85}\p{Z}]+$', '', 'g')), '') AS region,
  replace(lower(regexp_replace(status, '^[\x09-\x0D\x{85}\p{Z}]+|[\x09-\x0D\x{85}\p{Z}]+$', '', 'g')), '-', '_') AS status,
  CASE WHEN latitude = 0 AND longitude = 0 THEN NULL ELSE latitude END AS latitude,
  CASE WHEN latitude = 0 AND longitude = 0 THEN NULL ELSE longitude END AS longitude) FROM ev)
SELECT event_seq, shipment_id, vehicle_id, warehouse_id, region, latitude, longitude, status, weight_kg, distance_km, is_delayed, created_at, estimated_delivery_hours, actual_delivery_hours, event_timestamp, processed_at FROM clean
WHERE status IN ('created', 'in_transit', 'delivered', 'delayed')
