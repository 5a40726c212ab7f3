-- Every batch's row from a full scan of the log up to that batch.
WITH log AS (
  SELECT DISTINCT ON (seq) * FROM trip_changes
), batches AS (
  SELECT DISTINCT batch_id AS b FROM trip_changes
), events AS (
  SELECT b, count(*) AS events, count(*) FILTER (op = 'u' AND before IS NOT NULL AND after IS NOT NULL
    AND before.fare_amount IS NOT DISTINCT FROM after.fare_amount AND before.trip_distance IS NOT DISTINCT FROM after.trip_distance
    AND before.pickup_zip IS NOT DISTINCT FROM after.pickup_zip AND before.dropoff_zip IS NOT DISTINCT FROM after.dropoff_zip) AS no_change
  FROM log JOIN batches ON batch_id <= b GROUP BY b
), seen AS (
  SELECT b, after.trip_id AS k, ts_ms, [after.fare_amount::VARCHAR, after.trip_distance::VARCHAR, after.pickup_zip, after.dropoff_zip] AS tracked
  FROM log JOIN batches ON batch_id <= b
  WHERE op IN ('c', 'u') AND after.trip_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY b, after.trip_id, ts_ms ORDER BY seq DESC) = 1
), kept AS (
  SELECT b, k FROM seen
  WINDOW w AS (PARTITION BY b, k ORDER BY ts_ms)
  QUALIFY lag(ts_ms) OVER w IS NULL OR tracked IS DISTINCT FROM lag(tracked) OVER w
), versions AS (
  SELECT b, count(DISTINCT k) AS trips, count(*) AS versions FROM kept GROUP BY b
), joined AS (
  SELECT b, events, no_change, coalesce(trips, 0) AS trips, coalesce(versions, 0) AS versions,
    coalesce(versions, 0) - lag(coalesce(versions, 0), 1, 0) OVER (ORDER BY b) AS growth
  FROM events LEFT JOIN versions USING (b)
)
SELECT b AS batch_id, events, no_change, trips, versions, versions - trips AS closed, growth, CASE WHEN growth > 0 THEN 'pass' ELSE 'fail' END AS status
FROM joined
