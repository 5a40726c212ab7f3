WITH ev AS (
  SELECT DISTINCT ON (seq) CASE op WHEN 'd' THEN before.trip_id ELSE after.trip_id END AS k, ts_ms, seq, before, CASE WHEN op <> 'd' THEN after END AS leaves
  FROM trip_changes
  WHERE (op IN ('c', 'u') AND after.trip_id IS NOT NULL) OR (op = 'd' AND before.trip_id IS NOT NULL)
), ends AS (
  SELECT k, arg_min({'img': before}, (ts_ms, seq)).img AS first_found, arg_max({'img': leaves}, (ts_ms, seq)).img AS latest FROM ev GROUP BY k
), r AS (
  SELECT DISTINCT receipt_id, trip_id, issued_at FROM trip_receipts
), issued AS (
  SELECT r.*, arg_max({'img': leaves}, (ts_ms, seq)) FILTER (k IS NOT NULL) AS state
  FROM r LEFT JOIN ev ON k = trip_id AND ts_ms * 1000 <= epoch_us(issued_at)
  GROUP BY ALL
), found AS (
  SELECT receipt_id, trip_id, issued_at, CASE WHEN state IS NULL THEN first_found ELSE state.img END AS s, latest
  FROM issued LEFT JOIN ends ON k = trip_id
)
SELECT receipt_id, trip_id, issued_at, s.fare_amount AS fare_amount, s.trip_distance AS trip_distance, s.pickup_zip AS pickup_zip, s.dropoff_zip AS dropoff_zip,
  (s IS NULL) <> (latest IS NULL) OR (s IS NOT NULL AND (s.fare_amount IS DISTINCT FROM latest.fare_amount OR s.trip_distance IS DISTINCT FROM latest.trip_distance
    OR s.pickup_zip IS DISTINCT FROM latest.pickup_zip OR s.dropoff_zip IS DISTINCT FROM latest.dropoff_zip)) AS outdated
FROM found
