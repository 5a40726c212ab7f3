SELECT DISTINCT trip_id, 'c' AS op, NULL AS before,
       struct_pack(trip_id := trip_id, tpep_pickup_datetime := tpep_pickup_datetime, tpep_dropoff_datetime := tpep_dropoff_datetime,
                   fare_amount := fare_amount, trip_distance := trip_distance, pickup_zip := pickup_zip, dropoff_zip := dropoff_zip) AS after,
       1704067200000::BIGINT AS ts_ms
FROM trip_snapshots WHERE snapshot_date = DATE '2024-01-01'
