SELECT * FROM trip_history
WHERE trip_id IN (SELECT trip_id FROM trip_history GROUP BY trip_id HAVING count(*) FILTER (WHERE is_current) <> 1)
ORDER BY trip_id, valid_from
