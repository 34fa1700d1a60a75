WITH ev AS (SELECT * FROM shipment_events
  QUALIFY row_number() OVER (PARTITION BY event_seq ORDER BY processed_at, shipment_id, warehouse_id, region) = 1),
fl AS (SELECT shipment_id, min(event_seq) AS f, max(event_seq) AS l FROM ev GROUP BY shipment_id),
st AS (SELECT a.shipment_id, a.vehicle_id, a.warehouse_id, a.region, a.latitude, a.longitude, b.status,
  a.weight_kg, a.distance_km, b.is_delayed, a.created_at, a.estimated_delivery_hours, b.actual_delivery_hours,
  a.event_timestamp, b.processed_at
  FROM fl JOIN ev a ON a.event_seq = fl.f JOIN ev b ON b.event_seq = fl.l)
SELECT r.shipment_id, r.risk_score, r.risk_level, r.reason, st.region, st.warehouse_id
FROM risk_scores r LEFT JOIN st ON st.shipment_id = r.shipment_id WHERE r.risk_score >= 60
ORDER BY r.risk_score DESC, r.shipment_id LIMIT 20
