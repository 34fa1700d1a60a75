WITH s AS (SELECT DISTINCT * FROM region_snapshots),
inst AS (SELECT region, calculated_at, max(on_time_rate) AS r FROM s WHERE calculated_at IS NOT NULL GROUP BY 1, 2),
il AS (SELECT region, calculated_at, lag(r) OVER (PARTITION BY region ORDER BY calculated_at) AS prev,
  lag(calculated_at) OVER (PARTITION BY region ORDER BY calculated_at) AS prev_at FROM inst),
t AS (SELECT s.*, il.prev, il.prev_at FROM s JOIN il ON il.region = s.region AND il.calculated_at = s.calculated_at)
SELECT region, calculated_at, CAST(prev AS DECIMAL(5,2)) AS previous_rate,
  CAST(on_time_rate AS DECIMAL(5,2)) AS current_rate, 'High' AS severity,
  'Region ' || region || ' on-time rate dropped from ' || CAST(prev AS VARCHAR) || '% to ' || CAST(on_time_rate AS VARCHAR) || '%' AS message
FROM t WHERE prev_at IS NOT NULL AND prev IS NOT NULL AND on_time_rate IS NOT NULL AND prev - on_time_rate > 15
