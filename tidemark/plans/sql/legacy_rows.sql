-- The legacy history's rows as a bag: what a clustered rewrite must read back.
SELECT * FROM trip_history
