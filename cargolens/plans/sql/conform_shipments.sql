WITH recs AS (SELECT DISTINCT ON (partition, "offset") * FROM shipment_messages),
raw AS (SELECT partition, "offset", "timestamp" AS record_time, value,
  CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS payload FROM recs),
js AS (SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS j FROM raw),
dec AS (SELECT partition, "offset", record_time, payload, coalesce(json_type(j) = 'OBJECT', false) AS is_object,
  CASE WHEN json_type(j, '$.shipment_id') = 'VARCHAR' THEN json_extract_string(j, '$.shipment_id') END AS shipment_id,
  CASE WHEN json_type(j, '$.vehicle_id') = 'VARCHAR' THEN json_extract_string(j, '$.vehicle_id') END AS vehicle_id,
  CASE WHEN json_type(j, '$.warehouse_id') = 'VARCHAR' THEN json_extract_string(j, '$.warehouse_id') END AS warehouse_id,
  CASE WHEN json_type(j, '$.region') = 'VARCHAR' THEN json_extract_string(j, '$.region') END AS region,
  CASE WHEN json_type(j, '$.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract(j, '$.latitude') AS DOUBLE) END AS latitude,
  CASE WHEN json_type(j, '$.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract(j, '$.longitude') AS DOUBLE) END AS longitude,
  CASE WHEN json_type(j, '$.status') = 'VARCHAR' THEN json_extract_string(j, '$.status') END AS status,
  CASE WHEN json_type(j, '$.weight_kg') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract(j, '$.weight_kg') AS DOUBLE) END AS weight_kg,
  CASE WHEN json_type(j, '$.distance_km') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract(j, '$.distance_km') AS DOUBLE) END AS distance_km,
  CASE WHEN regexp_full_match(CASE WHEN json_type(j, '$.created_at') = 'VARCHAR' THEN json_extract_string(j, '$.created_at') END, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$') THEN TRY_CAST(CASE WHEN regexp_matches(CASE WHEN json_type(j, '$.created_at') = 'VARCHAR' THEN json_extract_string(j, '$.created_at') END, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$')
    THEN CASE WHEN json_type(j, '$.created_at') = 'VARCHAR' THEN json_extract_string(j, '$.created_at') END ELSE CASE WHEN json_type(j, '$.created_at') = 'VARCHAR' THEN json_extract_string(j, '$.created_at') END || 'Z' END AS TIMESTAMPTZ) END AS created_at,
  CASE WHEN json_type(j, '$.estimated_delivery_hours') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.estimated_delivery_hours') AS INTEGER) END AS estimated_delivery_hours,
  CASE WHEN json_type(j, '$.actual_delivery_hours') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.actual_delivery_hours') AS INTEGER) END AS actual_delivery_hours,
  CASE WHEN regexp_full_match(CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' THEN json_extract_string(j, '$.timestamp') END, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$') THEN TRY_CAST(CASE WHEN regexp_matches(CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' THEN json_extract_string(j, '$.timestamp') END, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$')
    THEN CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' THEN json_extract_string(j, '$.timestamp') END ELSE CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' THEN json_extract_string(j, '$.timestamp') END || 'Z' END AS TIMESTAMPTZ) END AS event_timestamp
  FROM js),
acc AS (SELECT * FROM dec WHERE is_object AND shipment_id IS NOT NULL AND vehicle_id IS NOT NULL AND status IS NOT NULL),
c AS (SELECT *, round(CAST(weight_kg AS DECIMAL(38,10)), 2) AS w2, round(CAST(distance_km AS DECIMAL(38,10)), 2) AS d2 FROM acc)
SELECT partition, "offset", shipment_id, vehicle_id, warehouse_id, region, latitude, longitude, status,
  CASE WHEN abs(w2) < 100000000 THEN CAST(w2 AS DECIMAL(10,2)) END AS weight_kg,
  CASE WHEN abs(d2) < 100000000 THEN CAST(d2 AS DECIMAL(10,2)) END AS distance_km,
  (coalesce(status = 'delayed', false) OR coalesce(CAST(actual_delivery_hours AS BIGINT) - estimated_delivery_hours > 2, false)) AS is_delayed, created_at, estimated_delivery_hours, actual_delivery_hours, event_timestamp,
  TIMESTAMPTZ '2026-05-31 00:00:00+00' AS processed_at,
  CASE WHEN coalesce(length(shipment_id) > 20 OR length(vehicle_id) > 20 OR length(warehouse_id) > 20 OR length(status) > 20
    OR length(region) > 50, false) THEN 'too_long'
    WHEN coalesce(abs(w2) >= 100000000, false) OR coalesce(abs(d2) >= 100000000, false) THEN 'out_of_range' END AS reject_reason
FROM c
