-- Per extract and pickup day: trips, and what changed since the extract before.
WITH extract AS (
    SELECT DISTINCT *, CAST(tpep_pickup_datetime AT TIME ZONE 'UTC' AS DATE) AS day FROM trip_snapshots
), dates AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS earlier
    FROM (SELECT DISTINCT snapshot_date FROM extract)
), new AS (
    SELECT snapshot_date AS refresh, * FROM extract
), old AS (
    SELECT d.snapshot_date AS refresh, e.* FROM dates d JOIN extract e ON e.snapshot_date = d.earlier
)
SELECT
    coalesce(n.refresh, o.refresh) AS snapshot_date,
    coalesce(n.day, o.day) AS day,
    count(n.trip_id) AS trips,
    count(*) FILTER (o.trip_id IS NULL) AS inserted,
    count(*) FILTER (n.trip_id IS NULL) AS deleted,
    count(*) FILTER (
        n.trip_id IS NOT NULL AND o.trip_id IS NOT NULL
        AND (n.tpep_pickup_datetime, n.tpep_dropoff_datetime, n.fare_amount, n.trip_distance, n.pickup_zip, n.dropoff_zip)
            IS DISTINCT FROM
            (o.tpep_pickup_datetime, o.tpep_dropoff_datetime, o.fare_amount, o.trip_distance, o.pickup_zip, o.dropoff_zip)
    ) AS updated
FROM new n FULL JOIN old o ON n.refresh = o.refresh AND n.day = o.day AND n.trip_id = o.trip_id
GROUP BY 1, 2
