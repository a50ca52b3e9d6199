-- uses: staged_ride_log trip_tables
SELECT CAST(trip_duration_sec // 60 AS INTEGER) AS minutes, count(*) AS no_trips
FROM typed GROUP BY 1
