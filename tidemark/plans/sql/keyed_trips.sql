-- The raw trips keyed by the SHA-256 of their non-NULL values joined by '|'.
SELECT sha256(concat_ws('|', strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S'),
                        strftime(tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S'),
                        trip_distance::VARCHAR, fare_amount::VARCHAR, pickup_zip::VARCHAR, dropoff_zip::VARCHAR)) AS trip_id,
       *
FROM trips
