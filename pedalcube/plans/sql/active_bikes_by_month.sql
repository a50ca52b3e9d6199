-- uses: staged_ride_log trip_tables
SELECT period, count(DISTINCT bike_id) AS active_bikes, count(*) AS no_trips
FROM facts GROUP BY period
