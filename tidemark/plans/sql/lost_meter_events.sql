WITH ev AS (
  SELECT DISTINCT ON (seq) seq, ts_ms, CASE op WHEN 'd' THEN before.trip_id ELSE after.trip_id END AS k,
    CASE WHEN op <> 'c' THEN before END AS found, CASE WHEN op <> 'd' THEN after END AS leaves
  FROM meter_changes
  WHERE (op = 'c' AND after.trip_id IS NOT NULL) OR (op = 'u' AND before IS NOT NULL AND after.trip_id IS NOT NULL)
    OR (op = 'd' AND before.trip_id IS NOT NULL)
), pairs AS (
  SELECT k, lag(leaves) OVER w AS before, found AS after, lag(seq) OVER w AS prev_seq, seq AS next_seq, lag(ts_ms) OVER w AS earliest, ts_ms
  FROM ev WINDOW w AS (PARTITION BY k ORDER BY ts_ms, seq)
)
SELECT k AS trip_id, CASE WHEN before IS NULL THEN 'c' WHEN after IS NULL THEN 'd' ELSE 'u' END AS op, before, after, prev_seq, next_seq,
  make_timestamp(earliest * 1000) AT TIME ZONE 'UTC' AS earliest_ts, make_timestamp(ts_ms * 1000) AT TIME ZONE 'UTC' AS latest_ts
FROM pairs
WHERE prev_seq IS NOT NULL AND ((before IS NULL) <> (after IS NULL)
  OR (before IS NOT NULL AND after IS NOT NULL AND (
    before.tpep_pickup_datetime IS DISTINCT FROM after.tpep_pickup_datetime OR before.tpep_dropoff_datetime IS DISTINCT FROM after.tpep_dropoff_datetime
    OR before.fare_amount IS DISTINCT FROM after.fare_amount OR before.trip_distance IS DISTINCT FROM after.trip_distance
    OR before.pickup_zip IS DISTINCT FROM after.pickup_zip OR before.dropoff_zip IS DISTINCT FROM after.dropoff_zip)))
