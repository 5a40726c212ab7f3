-- One open version per trip from its newest usable change in batch 1.
WITH ch AS (
  SELECT after.trip_id AS trip_id, ts_ms, seq, after FROM trip_changes
  WHERE batch_id = 1 AND op IN ('c', 'u') AND after IS NOT NULL AND after.trip_id IS NOT NULL
),
x AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY ts_ms DESC, seq DESC) AS r FROM ch) WHERE r = 1)
SELECT after.trip_id AS trip_id, after.tpep_pickup_datetime AS tpep_pickup_datetime,
       after.tpep_dropoff_datetime AS tpep_dropoff_datetime, after.fare_amount AS fare_amount,
       after.trip_distance AS trip_distance, after.pickup_zip AS pickup_zip, after.dropoff_zip AS dropoff_zip,
       epoch_ms(ts_ms) AS valid_from, NULL::TIMESTAMP AS valid_to, true AS is_current
FROM x
