WITH ev AS (SELECT * FROM shipment_events
  QUALIFY row_number() OVER (PARTITION BY event_seq ORDER BY processed_at, shipment_id, region, status, estimated_delivery_hours, actual_delivery_hours) = 1),
t AS (SELECT * FROM ev WHERE status IN ('delivered', 'delayed')
  QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY event_seq) = 1)
SELECT shipment_id, region, status, estimated_delivery_hours, actual_delivery_hours,
  actual_delivery_hours - estimated_delivery_hours AS delay_hours, (coalesce(status = 'delayed', false) OR coalesce(CAST(actual_delivery_hours AS BIGINT) - estimated_delivery_hours > 2, false)) AS is_delayed, NOT (coalesce(status = 'delayed', false) OR coalesce(CAST(actual_delivery_hours AS BIGINT) - estimated_delivery_hours > 2, false)) AS on_time, processed_at FROM t
