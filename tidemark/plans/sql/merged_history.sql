-- The legacy history with each trip's newest change of the whole log merged in once.
WITH ch AS (
  SELECT after.trip_id AS trip_id, ts_ms, seq, after
  FROM trip_changes
  WHERE op IN ('c', 'u') AND after IS NOT NULL AND after.trip_id IS NOT NULL
),
x AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY ts_ms DESC, seq DESC) AS r FROM ch
  ) WHERE r = 1
),
cur AS (SELECT * FROM trip_history WHERE is_current),
flag AS (
  SELECT c.*, x.ts_ms,
         x.trip_id IS NOT NULL AND epoch_ms(x.ts_ms) > c.valid_from AND (
           x.after.fare_amount IS DISTINCT FROM c.fare_amount OR x.after.trip_distance IS DISTINCT FROM c.trip_distance
           OR x.after.pickup_zip IS DISTINCT FROM c.pickup_zip OR x.after.dropoff_zip IS DISTINCT FROM c.dropoff_zip) AS closes
  FROM cur c LEFT JOIN x USING (trip_id)
),
opens AS (
  SELECT x.* FROM x
  WHERE NOT EXISTS (SELECT 1 FROM cur WHERE cur.trip_id = x.trip_id)
     OR EXISTS (SELECT 1 FROM flag WHERE flag.trip_id = x.trip_id AND flag.closes)
)
SELECT trip_id, tpep_pickup_datetime, tpep_dropoff_datetime, fare_amount, trip_distance, pickup_zip, dropoff_zip,
       valid_from, valid_to, is_current
FROM trip_history WHERE is_current IS NOT TRUE
UNION ALL
SELECT trip_id, tpep_pickup_datetime, tpep_dropoff_datetime, fare_amount, trip_distance, pickup_zip, dropoff_zip,
       valid_from, CASE WHEN closes THEN epoch_ms(ts_ms)::TIMESTAMPTZ ELSE valid_to END,
       CASE WHEN closes THEN false ELSE is_current END
FROM flag
UNION ALL
SELECT after.trip_id, after.tpep_pickup_datetime, after.tpep_dropoff_datetime, after.fare_amount, after.trip_distance,
       after.pickup_zip, after.dropoff_zip, epoch_ms(ts_ms)::TIMESTAMPTZ, NULL::TIMESTAMPTZ, true
FROM opens
