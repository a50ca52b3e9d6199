-- uses: staged_ride_log trip_tables
SELECT age, CAST(sum(trip_duration_sec // 60) AS DOUBLE) / count(*) AS avg
FROM facts GROUP BY age
