-- The 2024-01-01 extract against the legacy history valid at that instant.
WITH s AS (SELECT DISTINCT trip_id, tpep_pickup_datetime, tpep_dropoff_datetime, fare_amount, trip_distance, pickup_zip, dropoff_zip
           FROM trip_snapshots WHERE snapshot_date = DATE '2024-01-01'),
h AS (SELECT DISTINCT * FROM trip_history WHERE valid_from <= TIMESTAMPTZ '2024-01-01 00:00:00+00'
      AND (valid_to IS NULL OR valid_to > TIMESTAMPTZ '2024-01-01 00:00:00+00')),
k AS (SELECT trip_id FROM s UNION SELECT trip_id FROM h),
c AS (
  SELECT k.trip_id, (SELECT count(*) FROM h WHERE h.trip_id = k.trip_id) AS nh, (SELECT count(*) FROM s WHERE s.trip_id = k.trip_id) AS ns
  FROM k
)
SELECT c.trip_id,
  CASE WHEN ns = 0 THEN 'history_only' WHEN nh = 0 THEN 'snapshot_only' WHEN nh > 1 THEN 'ambiguous' ELSE 'differs' END AS status,
  nh::BIGINT AS n_history
FROM c
WHERE NOT (nh = 1 AND ns = 1 AND EXISTS (
  SELECT 1 FROM h JOIN s USING (trip_id) WHERE h.trip_id = c.trip_id
    AND h.fare_amount IS NOT DISTINCT FROM s.fare_amount AND h.trip_distance IS NOT DISTINCT FROM s.trip_distance
    AND h.pickup_zip IS NOT DISTINCT FROM s.pickup_zip AND h.dropoff_zip IS NOT DISTINCT FROM s.dropoff_zip))
