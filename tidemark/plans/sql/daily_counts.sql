-- Per day of 2024 H1: versions valid at midnight and versions opened that day.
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
, days AS (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2024-06-30', INTERVAL 1 DAY))::DATE AS day)
SELECT d.day,
  (SELECT count(*) FROM fh WHERE valid_from <= d.day::TIMESTAMP AND (valid_to IS NULL OR valid_to > d.day::TIMESTAMP))::BIGINT AS live_trips,
  (SELECT count(*) FROM fh WHERE valid_from::DATE = d.day)::BIGINT AS opened
FROM days d
