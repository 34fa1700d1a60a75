SELECT warehouse_id, count(*) AS violations FROM violation_log WHERE created_at > TIMESTAMPTZ '2026-05-31 00:00:00+00' - INTERVAL 24 HOUR
GROUP BY warehouse_id ORDER BY violations DESC, warehouse_id NULLS LAST LIMIT 10
