WITH ev AS (SELECT * FROM shipment_events
  QUALIFY row_number() OVER (PARTITION BY event_seq ORDER BY processed_at, shipment_id, status, distance_km, is_delayed, estimated_delivery_hours) = 1),
b AS (SELECT event_seq, shipment_id, CAST(least(100, CASE WHEN coalesce(distance_km > 1000 AND status = 'in_transit', false) THEN 30 ELSE 0 END
  + CASE WHEN is_delayed THEN 35 ELSE 0 END
  + CASE WHEN coalesce(estimated_delivery_hours < 5 AND distance_km > 800, false) THEN 25 ELSE 0 END) AS INTEGER) AS risk_score FROM ev)
SELECT event_seq, shipment_id, risk_score, CASE WHEN risk_score >= 80 THEN 'Critical' WHEN risk_score >= 60 THEN 'High' WHEN risk_score >= 30 THEN 'Medium' ELSE 'Low' END AS risk_level FROM b
