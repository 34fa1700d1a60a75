WITH s AS (SELECT DISTINCT * FROM region_snapshots),
inst AS (SELECT region, calculated_at, max(on_time_rate) AS r FROM s WHERE calculated_at IS NOT NULL GROUP BY 1, 2),
il AS (SELECT region, calculated_at, lag(r) OVER (PARTITION BY region ORDER BY calculated_at) AS prev,
  lag(calculated_at) OVER (PARTITION BY region ORDER BY calculated_at) AS prev_at FROM inst),
t AS (SELECT s.*, il.prev, il.prev_at FROM s JOIN il ON il.region = s.region AND il.calculated_at = s.calculated_at)
SELECT region, calculated_at, on_time_rate,
  CASE WHEN on_time_rate - prev > 5 THEN 'improving' WHEN on_time_rate - prev < -5 THEN 'declining' ELSE 'stable' END AS trend
FROM t UNION ALL SELECT region, calculated_at, on_time_rate, 'stable' FROM s WHERE calculated_at IS NULL
