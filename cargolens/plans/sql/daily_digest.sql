WITH ev AS (SELECT * FROM shipment_events
  QUALIFY row_number() OVER (PARTITION BY event_seq ORDER BY processed_at, shipment_id, status, region, distance_km, event_timestamp) = 1)
SELECT event_seq, shipment_id, status, region, distance_km, event_timestamp FROM ev
WHERE event_timestamp > TIMESTAMPTZ '2026-05-31 00:00:00+00' - INTERVAL 24 HOUR ORDER BY event_timestamp DESC, shipment_id, event_seq DESC LIMIT 50
