-- uses: staged_ride_log trip_tables
SELECT CAST(floor(age / 10) * 10 AS INTEGER) AS age_band, user_type, count(*) AS no_trips,
       CAST(sum(trip_duration_sec // 60) AS DOUBLE) / count(*) AS avg_minutes
FROM facts GROUP BY 1, 2
