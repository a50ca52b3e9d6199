-- uses: staged_ride_log trip_tables
SELECT period, end_station_id, count(*) AS no_trips
FROM facts
WHERE start_time BETWEEN TIMESTAMP '2019-06-01 00:00:00' AND TIMESTAMP '2020-05-31 00:00:00'
GROUP BY period, end_station_id
