-- One row per tracked field an update changed, values as text.
WITH u AS (
  SELECT DISTINCT seq, ts_ms, before, after FROM trip_changes
  WHERE op = 'u' AND before IS NOT NULL AND after IS NOT NULL
)
SELECT seq, after.trip_id AS trip_id, 'fare_amount' AS field, before.fare_amount::VARCHAR AS old_value,
       after.fare_amount::VARCHAR AS new_value, epoch_ms(ts_ms) AS event_ts
FROM u WHERE before.fare_amount IS DISTINCT FROM after.fare_amount
UNION ALL
SELECT seq, after.trip_id, 'trip_distance', before.trip_distance::VARCHAR, after.trip_distance::VARCHAR, epoch_ms(ts_ms)
FROM u WHERE before.trip_distance IS DISTINCT FROM after.trip_distance
UNION ALL
SELECT seq, after.trip_id, 'pickup_zip', before.pickup_zip, after.pickup_zip, epoch_ms(ts_ms)
FROM u WHERE before.pickup_zip IS DISTINCT FROM after.pickup_zip
UNION ALL
SELECT seq, after.trip_id, 'dropoff_zip', before.dropoff_zip, after.dropoff_zip, epoch_ms(ts_ms)
FROM u WHERE before.dropoff_zip IS DISTINCT FROM after.dropoff_zip
