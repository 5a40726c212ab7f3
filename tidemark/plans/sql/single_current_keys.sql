SELECT trip_id, count(*) FILTER (WHERE is_current)::BIGINT AS n_current, count(*)::BIGINT AS n_rows
FROM trip_history GROUP BY trip_id HAVING count(*) FILTER (WHERE is_current) <> 1
