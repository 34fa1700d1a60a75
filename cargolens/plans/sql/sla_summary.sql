SELECT count(*) AS total_violations, avg(CAST(violation_hours AS DOUBLE)) AS avg_violation_hours,
  max(violation_hours) AS max_violation_hours FROM violation_log WHERE created_at > TIMESTAMPTZ '2026-05-31 00:00:00+00' - INTERVAL 24 HOUR
