-- History from the 2024-01-01 extract followed by every usable change of the log.
WITH s AS (
  SELECT DISTINCT trip_id, struct_pack(trip_id := trip_id, tpep_pickup_datetime := tpep_pickup_datetime,
         tpep_dropoff_datetime := tpep_dropoff_datetime, fare_amount := fare_amount, trip_distance := trip_distance,
         pickup_zip := pickup_zip, dropoff_zip := dropoff_zip) AS after
  FROM trip_snapshots WHERE snapshot_date = DATE '2024-01-01'
),
ch AS (
  SELECT * FROM (
    SELECT after.trip_id AS trip_id, ts_ms, seq, after, row_number() OVER (PARTITION BY seq) AS rn
    FROM trip_changes WHERE op IN ('c', 'u') AND after IS NOT NULL AND after.trip_id IS NOT NULL
  ) WHERE rn = 1
),
one AS (
  SELECT trip_id, ts_ms, 1 AS rank, seq, after FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id, ts_ms ORDER BY seq DESC) AS r FROM ch) WHERE r = 1
  UNION ALL
  SELECT trip_id, 1704067200000, 0, NULL, after FROM s
),
lagged AS (SELECT *, lag(after) OVER (PARTITION BY trip_id ORDER BY ts_ms, rank, seq) AS p FROM one),
kept AS (
  SELECT * FROM lagged
  WHERE p IS NULL OR after.fare_amount IS DISTINCT FROM p.fare_amount OR after.trip_distance IS DISTINCT FROM p.trip_distance
     OR after.pickup_zip IS DISTINCT FROM p.pickup_zip OR after.dropoff_zip IS DISTINCT FROM p.dropoff_zip
),
v AS (SELECT *, lead(ts_ms) OVER (PARTITION BY trip_id ORDER BY ts_ms, rank, seq) AS next_ms FROM kept)
SELECT after.trip_id AS trip_id, after.tpep_pickup_datetime AS tpep_pickup_datetime,
       after.tpep_dropoff_datetime AS tpep_dropoff_datetime, after.fare_amount AS fare_amount,
       after.trip_distance AS trip_distance, after.pickup_zip AS pickup_zip, after.dropoff_zip AS dropoff_zip,
       epoch_ms(ts_ms) AS valid_from, epoch_ms(next_ms) AS valid_to, next_ms IS NULL AS is_current
FROM v
