-- The landed change log holds every feed row as delivered.
SELECT seq, batch_id, op, before, after, ts_ms FROM trip_changes
