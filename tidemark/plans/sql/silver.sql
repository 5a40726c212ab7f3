-- Silver: one row per distinct usable create or update, after-image fields by name.
SELECT DISTINCT after.trip_id AS trip_id, after.tpep_pickup_datetime AS tpep_pickup_datetime,
       after.tpep_dropoff_datetime AS tpep_dropoff_datetime, after.trip_distance AS trip_distance,
       after.fare_amount AS fare_amount, after.pickup_zip AS pickup_zip, after.dropoff_zip AS dropoff_zip,
       epoch_ms(ts_ms) AS event_ts, seq, batch_id
FROM trip_changes WHERE op IN ('c', 'u') AND after IS NOT NULL AND after.trip_id IS NOT NULL
