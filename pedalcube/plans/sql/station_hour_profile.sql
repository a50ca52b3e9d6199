-- uses: staged_ride_log trip_tables
SELECT start_station_id, CAST(hour(start_time) AS INTEGER) AS hour, count(*) AS no_trips
FROM facts GROUP BY 1, 2
