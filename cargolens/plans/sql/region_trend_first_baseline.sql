WITH s AS (SELECT DISTINCT * FROM region_snapshots),
base AS (SELECT region, calculated_at AS since, on_time_rate AS rate FROM s WHERE calculated_at IS NOT NULL AND on_time_rate IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY region ORDER BY calculated_at, on_time_rate DESC) = 1)
SELECT s.region, calculated_at, on_time_rate,
  CASE WHEN calculated_at > since AND on_time_rate - rate > 5 THEN 'improving'
       WHEN calculated_at > since AND on_time_rate - rate < -5 THEN 'declining' ELSE 'stable' END AS trend
FROM s LEFT JOIN base ON base.region = s.region
