-- Full history where a delete closes the open version: a change opens a version after a
-- delete or when its tracked fields differ from the previous event's; a delete closes one when
-- the previous event was a change.
WITH ev AS (
  SELECT * FROM (
    SELECT CASE WHEN op = 'd' THEN before.trip_id ELSE after.trip_id END AS trip_id, ts_ms, seq, op, after,
           row_number() OVER (PARTITION BY seq) AS rn
    FROM trip_changes
    WHERE (op IN ('c', 'u') AND after IS NOT NULL AND after.trip_id IS NOT NULL)
       OR (op = 'd' AND before IS NOT NULL AND before.trip_id IS NOT NULL)
  ) WHERE rn = 1
),
one AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id, ts_ms ORDER BY seq DESC) AS r FROM ev
  ) WHERE r = 1
),
lagged AS (
  SELECT *, lag(after) OVER w AS p, lag(op) OVER w AS pop
  FROM one WINDOW w AS (PARTITION BY trip_id ORDER BY ts_ms, seq)
),
marks AS (
  SELECT * FROM lagged
  WHERE (op <> 'd' AND (pop IS NULL OR pop = 'd'
          OR after.fare_amount IS DISTINCT FROM p.fare_amount
          OR after.trip_distance IS DISTINCT FROM p.trip_distance
          OR after.pickup_zip IS DISTINCT FROM p.pickup_zip
          OR after.dropoff_zip IS DISTINCT FROM p.dropoff_zip))
     OR (op = 'd' AND pop IS NOT NULL AND pop <> 'd')
),
v AS (
  SELECT *, lead(ts_ms) OVER (PARTITION BY trip_id ORDER BY ts_ms, seq) AS next_ms FROM marks
)
SELECT after.trip_id AS trip_id, after.tpep_pickup_datetime AS tpep_pickup_datetime,
       after.tpep_dropoff_datetime AS tpep_dropoff_datetime, after.fare_amount AS fare_amount,
       after.trip_distance AS trip_distance, after.pickup_zip AS pickup_zip, after.dropoff_zip AS dropoff_zip,
       epoch_ms(ts_ms) AS valid_from, epoch_ms(next_ms) AS valid_to, next_ms IS NULL AS is_current
FROM v WHERE op <> 'd'
