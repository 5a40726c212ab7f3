-- Create, update and delete events between consecutive extracts.
WITH s AS (
  SELECT DISTINCT snapshot_date, trip_id,
         struct_pack(trip_id := trip_id, tpep_pickup_datetime := tpep_pickup_datetime, tpep_dropoff_datetime := tpep_dropoff_datetime,
                     fare_amount := fare_amount, trip_distance := trip_distance, pickup_zip := pickup_zip, dropoff_zip := dropoff_zip) AS img
  FROM trip_snapshots
),
j AS (
  SELECT DATE '2024-03-01' AS snapshot_date, coalesce(o.trip_id, n.trip_id) AS trip_id, o.img AS before, n.img AS after
  FROM (SELECT * FROM s WHERE snapshot_date = DATE '2024-01-01') o
  FULL JOIN (SELECT * FROM s WHERE snapshot_date = DATE '2024-03-01') n ON o.trip_id = n.trip_id
  UNION ALL
  SELECT DATE '2024-05-01', coalesce(o.trip_id, n.trip_id), o.img, n.img
  FROM (SELECT * FROM s WHERE snapshot_date = DATE '2024-03-01') o
  FULL JOIN (SELECT * FROM s WHERE snapshot_date = DATE '2024-05-01') n ON o.trip_id = n.trip_id
),
e AS (
  SELECT *, CASE WHEN before IS NULL THEN 'c' WHEN after IS NULL THEN 'd'
                 WHEN before.fare_amount IS DISTINCT FROM after.fare_amount OR before.trip_distance IS DISTINCT FROM after.trip_distance
                   OR before.pickup_zip IS DISTINCT FROM after.pickup_zip OR before.dropoff_zip IS DISTINCT FROM after.dropoff_zip THEN 'u'
            END AS op
  FROM j
)
SELECT snapshot_date, trip_id, op, before, after, (epoch(snapshot_date::TIMESTAMP) * 1000)::BIGINT AS ts_ms
FROM e WHERE op IS NOT NULL
