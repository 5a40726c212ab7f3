WITH u AS (
  SELECT DISTINCT seq, batch_id, before, after FROM trip_changes WHERE op = 'u' AND before IS NOT NULL AND after IS NOT NULL
),
f AS (
  SELECT batch_id, 'fare_amount' AS field, before.fare_amount IS DISTINCT FROM after.fare_amount AS ch,
         after.fare_amount IS NULL AS tn, before.fare_amount IS NULL AS fn FROM u
  UNION ALL SELECT batch_id, 'trip_distance', before.trip_distance IS DISTINCT FROM after.trip_distance,
         after.trip_distance IS NULL, before.trip_distance IS NULL FROM u
  UNION ALL SELECT batch_id, 'pickup_zip', before.pickup_zip IS DISTINCT FROM after.pickup_zip,
         after.pickup_zip IS NULL, before.pickup_zip IS NULL FROM u
  UNION ALL SELECT batch_id, 'dropoff_zip', before.dropoff_zip IS DISTINCT FROM after.dropoff_zip,
         after.dropoff_zip IS NULL, before.dropoff_zip IS NULL FROM u
)
SELECT batch_id, field, count(*) FILTER (WHERE ch)::BIGINT AS changed, count(*) FILTER (WHERE ch AND tn)::BIGINT AS to_null,
       count(*) FILTER (WHERE ch AND fn)::BIGINT AS from_null
FROM f GROUP BY batch_id, field
