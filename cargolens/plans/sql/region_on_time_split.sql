WITH ev AS (SELECT * FROM shipment_events
  QUALIFY row_number() OVER (PARTITION BY event_seq ORDER BY processed_at, region, is_delayed) = 1)
SELECT region, count(*) FILTER (WHERE NOT is_delayed) AS on_time, count(*) FILTER (WHERE is_delayed) AS delayed
FROM ev GROUP BY region ORDER BY region NULLS LAST
