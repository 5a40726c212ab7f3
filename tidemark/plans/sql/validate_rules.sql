WITH n AS (SELECT rule_id, field, delta, lower(trim(field)) AS norm FROM corrections)
SELECT rule_id, CASE WHEN norm IN ('fare_amount', 'trip_distance', 'pickup_zip', 'dropoff_zip') THEN norm END AS field_norm,
       CASE WHEN norm NOT IN ('fare_amount', 'trip_distance', 'pickup_zip', 'dropoff_zip') THEN 'unknown_field'
            WHEN delta IS NULL THEN 'delta_null' WHEN field <> norm THEN 'not_normalized' END AS problem
FROM n
