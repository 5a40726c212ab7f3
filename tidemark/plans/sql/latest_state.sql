-- Each trip's newest event; trips whose newest event is a delete are absent.
WITH ev AS (
  SELECT CASE WHEN op = 'd' THEN before.trip_id ELSE after.trip_id END AS trip_id, ts_ms, seq, op, after
  FROM trip_changes
  WHERE (op IN ('c', 'u') AND after IS NOT NULL AND after.trip_id IS NOT NULL)
     OR (op = 'd' AND before IS NOT NULL AND before.trip_id IS NOT NULL)
),
x AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY ts_ms DESC, seq DESC) AS r FROM ev) WHERE r = 1)
SELECT after.trip_id AS trip_id, after.tpep_pickup_datetime AS tpep_pickup_datetime, after.tpep_dropoff_datetime AS tpep_dropoff_datetime,
       after.fare_amount AS fare_amount, after.trip_distance AS trip_distance, after.pickup_zip AS pickup_zip,
       after.dropoff_zip AS dropoff_zip, epoch_ms(ts_ms) AS event_ts
FROM x WHERE op <> 'd'
