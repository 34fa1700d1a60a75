WITH raised AS (SELECT *, created_at - lag(created_at) OVER problem > INTERVAL 60 SECONDS AS after_pause FROM alert_log
  WHERE created_at IS NOT NULL
  WINDOW problem AS (PARTITION BY type, severity, shipment_id, warehouse_id, region ORDER BY created_at)),
numbered AS (SELECT *, count(*) FILTER (after_pause) OVER (
  PARTITION BY type, severity, shipment_id, warehouse_id, region ORDER BY created_at) AS incident FROM raised)
SELECT type, severity, shipment_id, warehouse_id, region, min(created_at) AS first_raised, max(created_at) AS last_raised,
  count(DISTINCT created_at) AS times_raised, max(resolved_at) FILTER (resolved) AS resolved_at
FROM numbered GROUP BY type, severity, shipment_id, warehouse_id, region, incident
