-- Each trip's newest change in batch 1, labelled against the legacy current rows.
WITH ch AS (
  SELECT after.trip_id AS trip_id, ts_ms, seq, after FROM trip_changes
  WHERE batch_id = 1 AND op IN ('c', 'u') AND after IS NOT NULL AND after.trip_id IS NOT NULL
),
x AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY ts_ms DESC, seq DESC) AS r FROM ch) WHERE r = 1
),
cur AS (SELECT * FROM trip_history WHERE is_current),
latest AS (SELECT trip_id, max(valid_from) AS vf FROM cur GROUP BY trip_id)
SELECT x.trip_id,
  CASE WHEN l.vf IS NULL THEN 'new'
       WHEN epoch_ms(x.ts_ms)::TIMESTAMPTZ <= l.vf THEN 'stale'
       WHEN EXISTS (SELECT 1 FROM cur c WHERE c.trip_id = x.trip_id AND c.valid_from = l.vf AND (
            x.after.fare_amount IS DISTINCT FROM c.fare_amount OR x.after.trip_distance IS DISTINCT FROM c.trip_distance
            OR x.after.pickup_zip IS DISTINCT FROM c.pickup_zip OR x.after.dropoff_zip IS DISTINCT FROM c.dropoff_zip)) THEN 'changed'
       ELSE 'unchanged' END AS label,
  epoch_ms(x.ts_ms) AS event_ts, x.seq
FROM x LEFT JOIN latest l USING (trip_id)
