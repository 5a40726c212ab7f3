-- The full history after every batch, built anew for each, and the runs of batches that hold each version.
WITH ev AS (
  SELECT DISTINCT ON (seq) after.trip_id AS k, batch_id AS a, ts_ms, seq, after AS img
  FROM trip_changes WHERE op IN ('c', 'u') AND after.trip_id IS NOT NULL
), batches AS (
  SELECT b, row_number() OVER (ORDER BY b) AS n, lead(b) OVER (ORDER BY b) AS next_b FROM (SELECT DISTINCT batch_id AS b FROM trip_changes)
), seen AS (
  SELECT b, n, next_b, k, ts_ms, img,
    [img.fare_amount::VARCHAR, img.trip_distance::VARCHAR, img.pickup_zip, img.dropoff_zip] AS tracked
  FROM ev JOIN batches ON a <= b
  QUALIFY row_number() OVER (PARTITION BY b, k, ts_ms ORDER BY seq DESC) = 1
), kept AS (
  SELECT * FROM seen
  WINDOW w AS (PARTITION BY b, k ORDER BY ts_ms)
  QUALIFY lag(ts_ms) OVER w IS NULL OR tracked IS DISTINCT FROM lag(tracked) OVER w
), versions AS (
  SELECT b, n, next_b, img, ts_ms, lead(ts_ms) OVER (PARTITION BY b, k ORDER BY ts_ms) AS end_ms FROM kept
), runs AS (
  SELECT *, n - row_number() OVER (PARTITION BY img, ts_ms, end_ms ORDER BY n) AS run FROM versions
)
SELECT img.trip_id AS trip_id, img.tpep_pickup_datetime AS tpep_pickup_datetime, img.tpep_dropoff_datetime AS tpep_dropoff_datetime,
  img.fare_amount AS fare_amount, img.trip_distance AS trip_distance, img.pickup_zip AS pickup_zip, img.dropoff_zip AS dropoff_zip,
  make_timestamp(ts_ms * 1000) AT TIME ZONE 'UTC' AS valid_from, make_timestamp(end_ms * 1000) AT TIME ZONE 'UTC' AS valid_to,
  min(b)::INTEGER AS from_batch, arg_max({'b': next_b}, n).b::INTEGER AS to_batch
FROM runs GROUP BY img, ts_ms, end_ms, run
