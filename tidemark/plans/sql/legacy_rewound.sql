SELECT trip_id, tpep_pickup_datetime, tpep_dropoff_datetime, fare_amount, trip_distance, pickup_zip, dropoff_zip, valid_from,
       CASE WHEN valid_to > TIMESTAMPTZ '2023-10-01 00:00:00+00' THEN NULL ELSE valid_to END AS valid_to,
       CASE WHEN valid_to > TIMESTAMPTZ '2023-10-01 00:00:00+00' THEN true ELSE is_current END AS is_current
FROM trip_history WHERE valid_from <= TIMESTAMPTZ '2023-10-01 00:00:00+00'
