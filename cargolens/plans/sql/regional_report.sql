WITH s AS (SELECT DISTINCT * FROM region_snapshots WHERE calculated_at <= TIMESTAMPTZ '2026-05-31 00:00:00+00')
SELECT region, total_shipments, delivered, delayed, on_time_rate, trend FROM s
QUALIFY row_number() OVER (PARTITION BY region ORDER BY calculated_at DESC, total_shipments DESC NULLS LAST,
  delivered DESC NULLS LAST, delayed DESC NULLS LAST, on_time_rate DESC NULLS LAST, trend DESC NULLS LAST) = 1
ORDER BY on_time_rate NULLS LAST, region
