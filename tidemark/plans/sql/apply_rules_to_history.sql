-- The legacy history with the correction rules folded into its current rows.
WITH c AS (SELECT DISTINCT * FROM trip_history WHERE is_current),
r AS (SELECT *, lower(trim(field)) AS f FROM corrections WHERE lower(trim(field)) IN ('fare_amount', 'trip_distance', 'pickup_zip', 'dropoff_zip') AND delta IS NOT NULL),
m AS (
  SELECT c.*, r.rule_id, r.delta, r.ts_ms, r.f,
         row_number() OVER (PARTITION BY c.trip_id, c.tpep_pickup_datetime, c.tpep_dropoff_datetime, c.fare_amount, c.trip_distance,
                            c.pickup_zip, c.dropoff_zip, c.valid_from, c.valid_to, c.is_current ORDER BY r.priority, r.rule_id) AS w
  FROM c JOIN r ON (r.pickup_zip IS NULL OR r.pickup_zip = c.pickup_zip) AND (r.dropoff_zip IS NULL OR r.dropoff_zip = c.dropoff_zip)
),
e AS (
  SELECT *, CASE WHEN f = 'fare_amount' THEN fare_amount + delta ELSE fare_amount END AS nf,
            CASE WHEN f = 'trip_distance' THEN trip_distance + delta ELSE trip_distance END AS nd,
            CASE WHEN f = 'pickup_zip' THEN (pickup_zip::DOUBLE + delta)::BIGINT::VARCHAR ELSE pickup_zip END AS np,
            CASE WHEN f = 'dropoff_zip' THEN (dropoff_zip::DOUBLE + delta)::BIGINT::VARCHAR ELSE dropoff_zip END AS nz
  FROM m WHERE w = 1
),
cl AS (
  SELECT * FROM e WHERE epoch_ms(ts_ms)::TIMESTAMPTZ > valid_from AND (nf IS DISTINCT FROM fare_amount OR nd IS DISTINCT FROM trip_distance
    OR np IS DISTINCT FROM pickup_zip OR nz IS DISTINCT FROM dropoff_zip)
)
SELECT h.trip_id, h.tpep_pickup_datetime, h.tpep_dropoff_datetime, h.fare_amount, h.trip_distance, h.pickup_zip, h.dropoff_zip, h.valid_from,
       CASE WHEN cl.trip_id IS NOT NULL THEN epoch_ms(cl.ts_ms)::TIMESTAMPTZ ELSE h.valid_to END AS valid_to,
       CASE WHEN cl.trip_id IS NOT NULL THEN false ELSE h.is_current END AS is_current
FROM trip_history h LEFT JOIN cl
  ON h.is_current AND cl.trip_id = h.trip_id AND cl.tpep_pickup_datetime IS NOT DISTINCT FROM h.tpep_pickup_datetime
 AND cl.tpep_dropoff_datetime IS NOT DISTINCT FROM h.tpep_dropoff_datetime AND cl.fare_amount IS NOT DISTINCT FROM h.fare_amount
 AND cl.trip_distance IS NOT DISTINCT FROM h.trip_distance AND cl.pickup_zip IS NOT DISTINCT FROM h.pickup_zip
 AND cl.dropoff_zip IS NOT DISTINCT FROM h.dropoff_zip AND cl.valid_from IS NOT DISTINCT FROM h.valid_from
 AND cl.valid_to IS NOT DISTINCT FROM h.valid_to
UNION ALL
SELECT trip_id, tpep_pickup_datetime, tpep_dropoff_datetime, nf, nd, np, nz, epoch_ms(ts_ms)::TIMESTAMPTZ, NULL, true FROM cl
