WITH ev AS (SELECT * FROM shipment_events
  QUALIFY row_number() OVER (PARTITION BY event_seq ORDER BY processed_at, status) = 1)
SELECT status, count(*) AS shipments FROM ev GROUP BY status
