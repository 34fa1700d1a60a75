WITH ev AS (SELECT * FROM shipment_events
  QUALIFY row_number() OVER (PARTITION BY event_seq ORDER BY processed_at, region, actual_delivery_hours) = 1),
h AS (SELECT region, actual_delivery_hours AS v, count(*) AS n FROM ev WHERE actual_delivery_hours IS NOT NULL GROUP BY 1, 2),
c AS (SELECT *, sum(n) OVER (PARTITION BY region ORDER BY v ROWS UNBOUNDED PRECEDING) AS cum,
  sum(n) OVER (PARTITION BY region) AS total FROM h)
SELECT region, CAST(max(total) AS BIGINT) AS rows, min(v) FILTER (WHERE cum * 100 >= total * 50) AS p50,
  min(v) FILTER (WHERE cum * 100 >= total * 90) AS p90, min(v) FILTER (WHERE cum * 100 >= total * 99) AS p99
FROM c GROUP BY region
