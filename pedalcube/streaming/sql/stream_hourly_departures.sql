-- uses: staged_ride_log trip_tables
SELECT start_station_id, date_trunc('hour', start_time) AS window_start, count(*) AS no_trips FROM typed GROUP BY 1, 2
