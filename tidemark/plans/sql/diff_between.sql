-- Trips that appeared or changed between 2024-03-01 and 2024-05-01.
WITH fh AS (
WITH ch AS (
  SELECT * FROM (
    SELECT after.trip_id AS trip_id, ts_ms, seq, after,
           row_number() OVER (PARTITION BY seq) AS rn
    FROM trip_changes
    WHERE op IN ('c', 'u') AND after IS NOT NULL AND after.trip_id IS NOT NULL
  ) WHERE rn = 1
),
one AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id, ts_ms ORDER BY seq DESC) AS r FROM ch
  ) WHERE r = 1
),
lagged AS (
  SELECT *, lag(after) OVER (PARTITION BY trip_id ORDER BY ts_ms, seq) AS p FROM one
),
kept AS (
  SELECT * FROM lagged
  WHERE p IS NULL
     OR after.fare_amount IS DISTINCT FROM p.fare_amount
     OR after.trip_distance IS DISTINCT FROM p.trip_distance
     OR after.pickup_zip IS DISTINCT FROM p.pickup_zip
     OR after.dropoff_zip IS DISTINCT FROM p.dropoff_zip
),
v AS (
  SELECT *, lead(ts_ms) OVER (PARTITION BY trip_id ORDER BY ts_ms, seq) AS next_ms FROM kept
)
SELECT after.trip_id AS trip_id, after.tpep_pickup_datetime AS tpep_pickup_datetime,
       after.tpep_dropoff_datetime AS tpep_dropoff_datetime, after.fare_amount AS fare_amount,
       after.trip_distance AS trip_distance, after.pickup_zip AS pickup_zip, after.dropoff_zip AS dropoff_zip,
       epoch_ms(ts_ms) AS valid_from, epoch_ms(next_ms) AS valid_to, next_ms IS NULL AS is_current
FROM v
)
, a AS (SELECT * FROM fh WHERE valid_from <= TIMESTAMP '2024-03-01' AND (valid_to IS NULL OR valid_to > TIMESTAMP '2024-03-01')),
b AS (SELECT * FROM fh WHERE valid_from <= TIMESTAMP '2024-05-01' AND (valid_to IS NULL OR valid_to > TIMESTAMP '2024-05-01'))
SELECT b.trip_id, CASE WHEN a.trip_id IS NULL THEN 'c' ELSE 'u' END AS op, a.valid_from AS from_valid_from, b.valid_from AS to_valid_from
FROM b LEFT JOIN a USING (trip_id)
WHERE a.trip_id IS NULL OR a.fare_amount IS DISTINCT FROM b.fare_amount OR a.trip_distance IS DISTINCT FROM b.trip_distance
   OR a.pickup_zip IS DISTINCT FROM b.pickup_zip OR a.dropoff_zip IS DISTINCT FROM b.dropoff_zip
