WITH c AS (SELECT DISTINCT * FROM trip_history WHERE is_current),
r AS (SELECT *, lower(trim(field)) IN ('fare_amount', 'trip_distance', 'pickup_zip', 'dropoff_zip') AND delta IS NOT NULL AS usable FROM corrections),
m AS (
  SELECT c.trip_id, r.rule_id,
         row_number() OVER (PARTITION BY c.trip_id, c.tpep_pickup_datetime, c.tpep_dropoff_datetime, c.fare_amount, c.trip_distance,
                            c.pickup_zip, c.dropoff_zip, c.valid_from, c.valid_to, c.is_current ORDER BY r.priority, r.rule_id) AS w
  FROM c JOIN r ON r.usable AND (r.pickup_zip IS NULL OR r.pickup_zip = c.pickup_zip) AND (r.dropoff_zip IS NULL OR r.dropoff_zip = c.dropoff_zip)
)
SELECT r.rule_id, r.usable, count(m.rule_id)::BIGINT AS matched, count(*) FILTER (WHERE m.w = 1)::BIGINT AS applied,
       count(DISTINCT CASE WHEN m.w = 1 THEN m.trip_id END)::BIGINT AS trips
FROM r LEFT JOIN m ON m.rule_id = r.rule_id GROUP BY r.rule_id, r.usable
