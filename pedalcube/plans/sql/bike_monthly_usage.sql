-- uses: staged_ride_log trip_tables
SELECT bike_id, period, count(*) AS no_trips, CAST(sum(trip_duration_sec) AS BIGINT) AS total_duration_sec
FROM facts GROUP BY bike_id, period
