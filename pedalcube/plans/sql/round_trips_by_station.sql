-- uses: staged_ride_log trip_tables
SELECT start_station_id AS station_id, count(*) AS no_trips
FROM facts WHERE start_station_id = end_station_id GROUP BY 1
