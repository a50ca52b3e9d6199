-- Staged records: the ride_log table as loaded.
staged AS (SELECT * FROM ride_log)
