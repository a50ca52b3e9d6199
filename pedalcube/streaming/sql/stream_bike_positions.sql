-- uses: staged_ride_log ride_times
SELECT bike_id, end_station AS station_id, end_time AS parked_at
FROM rides
QUALIFY row_number() OVER (PARTITION BY bike_id ORDER BY end_time DESC, start_time DESC, end_station DESC NULLS LAST) = 1
