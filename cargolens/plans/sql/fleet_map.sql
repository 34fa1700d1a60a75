WITH ev AS (SELECT * FROM shipment_events
  QUALIFY row_number() OVER (PARTITION BY event_seq ORDER BY processed_at, event_timestamp, shipment_id, latitude, longitude, status, region, warehouse_id, distance_km, is_delayed) = 1),
latest AS (SELECT shipment_id, latitude, longitude, status, region, warehouse_id, distance_km, is_delayed FROM ev
  QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY event_timestamp DESC NULLS FIRST, event_seq DESC) = 1)
SELECT l.*, coalesce(r.risk_level, 'Low') AS risk_level
FROM latest l LEFT JOIN risk_scores r ON r.shipment_id = l.shipment_id
