WITH one AS (
  SELECT * FROM trip_history
  QUALIFY row_number() OVER (PARTITION BY trip_id, valid_from ORDER BY valid_to DESC NULLS FIRST, fare_amount DESC NULLS LAST,
    trip_distance DESC NULLS LAST, pickup_zip DESC NULLS LAST, dropoff_zip DESC NULLS LAST,
    tpep_dropoff_datetime DESC NULLS LAST, tpep_pickup_datetime DESC NULLS LAST) = 1
), kept AS (
  SELECT * FROM one
  WINDOW w AS (PARTITION BY trip_id ORDER BY valid_from)
  QUALIFY lag(valid_from) OVER w IS NULL OR fare_amount IS DISTINCT FROM lag(fare_amount) OVER w OR trip_distance IS DISTINCT FROM lag(trip_distance) OVER w
    OR pickup_zip IS DISTINCT FROM lag(pickup_zip) OVER w OR dropoff_zip IS DISTINCT FROM lag(dropoff_zip) OVER w
), tiled AS (
  SELECT * REPLACE (lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current)
  FROM kept WINDOW w AS (PARTITION BY trip_id ORDER BY valid_from)
)
SELECT *, (trip_id, tpep_pickup_datetime, tpep_dropoff_datetime, fare_amount, trip_distance, pickup_zip, dropoff_zip, valid_from, valid_to, is_current)::VARCHAR
  NOT IN (SELECT (trip_id, tpep_pickup_datetime, tpep_dropoff_datetime, fare_amount, trip_distance, pickup_zip, dropoff_zip, valid_from, valid_to, is_current)::VARCHAR
    FROM trip_history) AS repaired
FROM tiled
