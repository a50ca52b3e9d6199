-- uses: feed_split
SELECT fields[1] AS trip_duration,
       fields[2] AS start_time,
       fields[3] AS stop_time,
       fields[4] AS start_station_id,
       fields[5] AS start_station_name,
       fields[6] AS start_station_lat,
       fields[7] AS start_station_lon,
       fields[8] AS end_station_id,
       fields[9] AS end_station_name,
       fields[10] AS end_station_lat,
       fields[11] AS end_station_lon,
       fields[12] AS bike_id,
       fields[13] AS user_type,
       fields[14] AS birth_year,
       fields[15] AS gender,
       file_name
FROM split_lines WHERE len(fields) = 15
