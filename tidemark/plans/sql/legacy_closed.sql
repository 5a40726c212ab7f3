SELECT * FROM trip_history WHERE is_current = false
