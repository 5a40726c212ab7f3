-- The history a batch-by-batch merge of each trip's newest change leaves, as a recursive fold.
WITH RECURSIVE ch AS (
  SELECT DISTINCT after.trip_id AS trip_id, batch_id, ts_ms, seq, after
  FROM trip_changes WHERE op IN ('c', 'u') AND after IS NOT NULL AND after.trip_id IS NOT NULL
),
per_batch AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trip_id, batch_id ORDER BY ts_ms DESC, seq DESC) AS r FROM ch) WHERE r = 1
),
ranked AS (
  SELECT trip_id, batch_id, ts_ms, seq, after, row_number() OVER (PARTITION BY trip_id ORDER BY batch_id) AS i FROM per_batch
),
fold AS (
  SELECT trip_id, i, ts_ms AS c_ts, seq AS c_seq, after AS c_after, ts_ms AS v_ts, seq AS v_seq, after AS v_after, true AS opened
  FROM ranked WHERE i = 1
  UNION ALL
  SELECT f.trip_id, r.i, n.c_ts, n.c_seq, n.c_after,
         CASE WHEN o.opens THEN n.c_ts ELSE f.v_ts END, CASE WHEN o.opens THEN n.c_seq ELSE f.v_seq END,
         CASE WHEN o.opens THEN n.c_after ELSE f.v_after END, o.opens
  FROM fold f
  JOIN ranked r ON r.trip_id = f.trip_id AND r.i = f.i + 1
  CROSS JOIN LATERAL (
    SELECT CASE WHEN r.ts_ms > f.c_ts OR (r.ts_ms = f.c_ts AND r.seq > f.c_seq) THEN r.ts_ms ELSE f.c_ts END AS c_ts,
           CASE WHEN r.ts_ms > f.c_ts OR (r.ts_ms = f.c_ts AND r.seq > f.c_seq) THEN r.seq ELSE f.c_seq END AS c_seq,
           CASE WHEN r.ts_ms > f.c_ts OR (r.ts_ms = f.c_ts AND r.seq > f.c_seq) THEN r.after ELSE f.c_after END AS c_after
  ) n
  CROSS JOIN LATERAL (
    SELECT n.c_ts > f.v_ts AND (
      n.c_after.fare_amount IS DISTINCT FROM f.v_after.fare_amount OR n.c_after.trip_distance IS DISTINCT FROM f.v_after.trip_distance
      OR n.c_after.pickup_zip IS DISTINCT FROM f.v_after.pickup_zip OR n.c_after.dropoff_zip IS DISTINCT FROM f.v_after.dropoff_zip) AS opens
  ) o
),
v AS (
  SELECT trip_id, v_ts, v_after, lead(v_ts) OVER (PARTITION BY trip_id ORDER BY i) AS next_ms FROM fold WHERE opened
)
SELECT v_after.trip_id AS trip_id, v_after.tpep_pickup_datetime AS tpep_pickup_datetime,
       v_after.tpep_dropoff_datetime AS tpep_dropoff_datetime, v_after.fare_amount AS fare_amount,
       v_after.trip_distance AS trip_distance, v_after.pickup_zip AS pickup_zip, v_after.dropoff_zip AS dropoff_zip,
       epoch_ms(v_ts) AS valid_from, epoch_ms(next_ms) AS valid_to, next_ms IS NULL AS is_current
FROM v
