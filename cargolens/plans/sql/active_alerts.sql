SELECT type, severity, count(*) AS count, max(created_at) AS latest FROM alert_log WHERE resolved = false
GROUP BY type, severity ORDER BY CASE severity WHEN 'Critical' THEN 0 WHEN 'High' THEN 1 WHEN 'Medium' THEN 2 ELSE 3 END, type
