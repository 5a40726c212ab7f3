-- Events whose before image differs from the same trip's previous after image.
WITH ev AS (
  SELECT * FROM (
    SELECT coalesce(after.trip_id, before.trip_id) AS trip_id, seq, ts_ms, before, after,
           row_number() OVER (PARTITION BY seq) AS rn
    FROM trip_changes
  ) WHERE rn = 1 AND trip_id IS NOT NULL
),
p AS (
  SELECT *, lag(after) OVER w AS pa, lag(seq) OVER w AS pseq
  FROM ev WINDOW w AS (PARTITION BY trip_id ORDER BY ts_ms, seq)
),
n AS (
  SELECT trip_id, seq, pseq AS prev_seq,
    ((before.tpep_pickup_datetime IS DISTINCT FROM pa.tpep_pickup_datetime)::INT
     + (before.tpep_dropoff_datetime IS DISTINCT FROM pa.tpep_dropoff_datetime)::INT
     + (before.fare_amount IS DISTINCT FROM pa.fare_amount)::INT
     + (before.trip_distance IS DISTINCT FROM pa.trip_distance)::INT
     + (before.pickup_zip IS DISTINCT FROM pa.pickup_zip)::INT
     + (before.dropoff_zip IS DISTINCT FROM pa.dropoff_zip)::INT)::INT AS n_fields
  FROM p WHERE before IS NOT NULL AND pa IS NOT NULL
)
SELECT * FROM n WHERE n_fields > 0
