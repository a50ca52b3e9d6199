-- uses: staged_ride_log trip_tables
SELECT CAST(start_time AS DATE) AS trip_date, count(*) AS no_trips,
       count(*) FILTER (WHERE user_type = 'Subscriber') AS subscribers,
       count(*) FILTER (WHERE user_type = 'Customer') AS customers
FROM facts GROUP BY 1
