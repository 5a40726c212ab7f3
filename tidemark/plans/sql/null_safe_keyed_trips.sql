-- The raw trips keyed so that NULL positions stay apart: N for NULL, else length:text.
WITH t AS (
  SELECT *, strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS a, strftime(tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S') AS b,
         trip_distance::VARCHAR AS c, fare_amount::VARCHAR AS d, pickup_zip::VARCHAR AS e, dropoff_zip::VARCHAR AS f
  FROM trips
)
SELECT sha256(concat_ws('|',
         coalesce(length(a) || ':' || a, 'N'), coalesce(length(b) || ':' || b, 'N'), coalesce(length(c) || ':' || c, 'N'),
         coalesce(length(d) || ':' || d, 'N'), coalesce(length(e) || ':' || e, 'N'), coalesce(length(f) || ':' || f, 'N'))) AS trip_id,
       tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, fare_amount, pickup_zip, dropoff_zip
FROM t
