-- Fact-load keys held by two or more raw rows, with the number of distinct rows behind each.
WITH k AS (
  SELECT sha256(concat_ws('|', strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S'),
                          strftime(tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S'),
                          trip_distance::VARCHAR, fare_amount::VARCHAR, pickup_zip::VARCHAR, dropoff_zip::VARCHAR)) AS trip_id, *
  FROM trips
),
v AS (
  SELECT trip_id, count(*) AS n FROM k
  GROUP BY trip_id, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, fare_amount, pickup_zip, dropoff_zip
)
SELECT trip_id, sum(n)::BIGINT AS n_rows, count(*)::BIGINT AS n_variants FROM v GROUP BY trip_id HAVING sum(n) >= 2
