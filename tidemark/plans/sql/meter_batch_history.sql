-- What merging the meters' newest change per trip leaves, batch after batch, from an empty start.
WITH RECURSIVE ev AS (
  SELECT DISTINCT ON (seq) after.trip_id AS k, batch_id AS b, ts_ms, seq, after AS img
  FROM meter_changes WHERE op IN ('c', 'u') AND after.trip_id IS NOT NULL
), newest AS (
  SELECT k, b, {'ts_ms': ts_ms, 'seq': seq, 'img': img} AS x FROM ev
  QUALIFY row_number() OVER (PARTITION BY k, b ORDER BY ts_ms DESC, seq DESC) = 1
), steps AS (
  SELECT k, x, row_number() OVER (PARTITION BY k ORDER BY b) AS i FROM newest
), fold AS (
  SELECT k, i, x AS cand, x AS cur, true AS opens FROM steps WHERE i = 1
  UNION ALL
  SELECT k, i, cand, CASE WHEN opens THEN cand ELSE cur END, opens
  FROM (
    SELECT k, i, cand, cur, cand.ts_ms > cur.ts_ms AND (
        cand.img.fare_amount IS DISTINCT FROM cur.img.fare_amount OR cand.img.trip_distance IS DISTINCT FROM cur.img.trip_distance
        OR cand.img.pickup_zip IS DISTINCT FROM cur.img.pickup_zip OR cand.img.dropoff_zip IS DISTINCT FROM cur.img.dropoff_zip) AS opens
    FROM (
      SELECT s.k, s.i, f.cur,
        CASE WHEN s.x.ts_ms > f.cand.ts_ms OR (s.x.ts_ms = f.cand.ts_ms AND s.x.seq > f.cand.seq) THEN s.x ELSE f.cand END AS cand
      FROM fold f JOIN steps s ON s.k = f.k AND s.i = f.i + 1
    )
  )
)
SELECT cur.img.trip_id AS trip_id, cur.img.tpep_pickup_datetime AS tpep_pickup_datetime, cur.img.tpep_dropoff_datetime AS tpep_dropoff_datetime,
  cur.img.fare_amount AS fare_amount, cur.img.trip_distance AS trip_distance, cur.img.pickup_zip AS pickup_zip, cur.img.dropoff_zip AS dropoff_zip,
  make_timestamp(cur.ts_ms * 1000) AT TIME ZONE 'UTC' AS valid_from,
  make_timestamp(lead(cur.ts_ms) OVER w * 1000) AT TIME ZONE 'UTC' AS valid_to,
  lead(cur.ts_ms) OVER w IS NULL AS is_current
FROM fold WHERE opens
WINDOW w AS (PARTITION BY k ORDER BY i)
