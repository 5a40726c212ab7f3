SELECT * FROM trip_history WHERE is_current = false AND valid_to IS NULL
