-- uses: staged_ride_log trip_tables
SELECT age, CASE WHEN gender = 1 THEN 'Male' WHEN gender = 2 THEN 'Female' END AS gender,
       count(*) AS no_trips
FROM facts GROUP BY 1, 2
