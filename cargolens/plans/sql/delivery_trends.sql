WITH ev AS (SELECT * FROM shipment_events
  QUALIFY row_number() OVER (PARTITION BY event_seq ORDER BY processed_at, status, region, actual_delivery_hours, estimated_delivery_hours) = 1)
SELECT region, avg(actual_delivery_hours) AS avg_hours, avg(estimated_delivery_hours) AS est_hours
FROM ev WHERE status = 'delivered' GROUP BY region
