-- A history from the extracts alone: one version per observed change of state.
WITH s AS (SELECT DISTINCT * FROM trip_snapshots),
d AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) - 1 AS i FROM (SELECT DISTINCT snapshot_date FROM trip_snapshots)),
r AS (SELECT s.*, d.i FROM s JOIN d USING (snapshot_date)),
l AS (
  SELECT *, lag(i) OVER w AS pi, lag(fare_amount) OVER w AS pf, lag(trip_distance) OVER w AS pd, lag(pickup_zip) OVER w AS pp,
         lag(dropoff_zip) OVER w AS pz, i - row_number() OVER w AS run
  FROM r WINDOW w AS (PARTITION BY trip_id ORDER BY i)
),
e AS (SELECT *, max(i) OVER (PARTITION BY trip_id, run) + 1 AS run_end FROM l),
k AS (
  SELECT * FROM e WHERE pi IS NULL OR pi <> i - 1 OR fare_amount IS DISTINCT FROM pf OR trip_distance IS DISTINCT FROM pd
    OR pickup_zip IS DISTINCT FROM pp OR dropoff_zip IS DISTINCT FROM pz
),
v AS (SELECT *, lead(i) OVER (PARTITION BY trip_id ORDER BY i) AS ni FROM k),
t AS (
  SELECT v.*, least((SELECT snapshot_date FROM d WHERE d.i = v.ni), (SELECT snapshot_date FROM d WHERE d.i = v.run_end)) AS end_day FROM v
)
SELECT trip_id, tpep_pickup_datetime, tpep_dropoff_datetime, fare_amount, trip_distance, pickup_zip, dropoff_zip,
       snapshot_date::TIMESTAMP AS valid_from, end_day::TIMESTAMP AS valid_to, end_day IS NULL AS is_current
FROM t
