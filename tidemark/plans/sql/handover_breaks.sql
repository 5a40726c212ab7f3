-- Trips whose first logged update does not start from any legacy current row.
WITH cur AS (SELECT DISTINCT * FROM trip_history WHERE is_current),
u AS (
  SELECT * FROM (
    SELECT after.trip_id AS trip_id, seq, ts_ms, before, row_number() OVER (PARTITION BY after.trip_id ORDER BY ts_ms, seq) AS r
    FROM trip_changes WHERE op = 'u' AND before IS NOT NULL AND after IS NOT NULL AND after.trip_id IS NOT NULL
  ) WHERE r = 1
)
SELECT u.trip_id, u.seq, (SELECT count(*) FROM cur WHERE cur.trip_id = u.trip_id)::BIGINT AS n_current
FROM u
WHERE EXISTS (SELECT 1 FROM cur WHERE cur.trip_id = u.trip_id)
  AND NOT EXISTS (SELECT 1 FROM cur WHERE cur.trip_id = u.trip_id
    AND cur.fare_amount IS NOT DISTINCT FROM u.before.fare_amount AND cur.trip_distance IS NOT DISTINCT FROM u.before.trip_distance
    AND cur.pickup_zip IS NOT DISTINCT FROM u.before.pickup_zip AND cur.dropoff_zip IS NOT DISTINCT FROM u.before.dropoff_zip)
