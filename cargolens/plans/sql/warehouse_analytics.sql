WITH ev AS (SELECT * FROM shipment_events
  QUALIFY row_number() OVER (PARTITION BY event_seq ORDER BY processed_at, warehouse_id, is_delayed, distance_km) = 1)
SELECT warehouse_id, count(*) AS total_shipments, count(*) FILTER (WHERE is_delayed) AS delayed,
  CAST(CASE WHEN (count(distance_km)) > 0 THEN CAST(sign(sum(CAST(distance_km * 100 AS BIGINT))) * ((2 * abs(sum(CAST(distance_km * 100 AS BIGINT))) + (count(distance_km))) // (2 * (count(distance_km)))) AS DECIMAL(18,0)) * 0.01 END AS DECIMAL(10,2)) AS avg_distance_km,
  CAST(CASE WHEN (count(*)) > 0 THEN CAST(((20000 * (count(*) FILTER (WHERE NOT is_delayed)) + (count(*))) // (2 * (count(*)))) AS DECIMAL(18,0)) * 0.01 END AS DECIMAL(5,2)) AS on_time_pct
FROM ev GROUP BY warehouse_id ORDER BY total_shipments DESC, warehouse_id NULLS LAST
