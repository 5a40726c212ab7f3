SELECT DISTINCT seq, batch_id, after.trip_id AS trip_id,
       (before.tpep_pickup_datetime IS DISTINCT FROM after.tpep_pickup_datetime
        OR before.tpep_dropoff_datetime IS DISTINCT FROM after.tpep_dropoff_datetime) AS carried_changed
FROM trip_changes
WHERE op = 'u' AND before IS NOT NULL AND after IS NOT NULL
  AND before.fare_amount IS NOT DISTINCT FROM after.fare_amount AND before.trip_distance IS NOT DISTINCT FROM after.trip_distance
  AND before.pickup_zip IS NOT DISTINCT FROM after.pickup_zip AND before.dropoff_zip IS NOT DISTINCT FROM after.dropoff_zip
