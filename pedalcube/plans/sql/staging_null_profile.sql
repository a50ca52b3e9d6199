-- uses: staged_ride_log
SELECT 'trip_duration' AS column_name, count(*) FILTER (WHERE trip_duration IS NULL) AS nulls, count(*) FILTER (WHERE trip_duration = 'NULL') AS null_texts, count(*) FILTER (WHERE regexp_full_match(trip_duration, '\s*')) AS blanks FROM ride_log
UNION ALL
SELECT 'start_time' AS column_name, count(*) FILTER (WHERE start_time IS NULL) AS nulls, count(*) FILTER (WHERE start_time = 'NULL') AS null_texts, count(*) FILTER (WHERE regexp_full_match(start_time, '\s*')) AS blanks FROM ride_log
UNION ALL
SELECT 'stop_time' AS column_name, count(*) FILTER (WHERE stop_time IS NULL) AS nulls, count(*) FILTER (WHERE stop_time = 'NULL') AS null_texts, count(*) FILTER (WHERE regexp_full_match(stop_time, '\s*')) AS blanks FROM ride_log
UNION ALL
SELECT 'start_station_id' AS column_name, count(*) FILTER (WHERE start_station_id IS NULL) AS nulls, count(*) FILTER (WHERE start_station_id = 'NULL') AS null_texts, count(*) FILTER (WHERE regexp_full_match(start_station_id, '\s*')) AS blanks FROM ride_log
UNION ALL
SELECT 'start_station_name' AS column_name, count(*) FILTER (WHERE start_station_name IS NULL) AS nulls, count(*) FILTER (WHERE start_station_name = 'NULL') AS null_texts, count(*) FILTER (WHERE regexp_full_match(start_station_name, '\s*')) AS blanks FROM ride_log
UNION ALL
SELECT 'start_station_lat' AS column_name, count(*) FILTER (WHERE start_station_lat IS NULL) AS nulls, count(*) FILTER (WHERE start_station_lat = 'NULL') AS null_texts, count(*) FILTER (WHERE regexp_full_match(start_station_lat, '\s*')) AS blanks FROM ride_log
UNION ALL
SELECT 'start_station_lon' AS column_name, count(*) FILTER (WHERE start_station_lon IS NULL) AS nulls, count(*) FILTER (WHERE start_station_lon = 'NULL') AS null_texts, count(*) FILTER (WHERE regexp_full_match(start_station_lon, '\s*')) AS blanks FROM ride_log
UNION ALL
SELECT 'end_station_id' AS column_name, count(*) FILTER (WHERE end_station_id IS NULL) AS nulls, count(*) FILTER (WHERE end_station_id = 'NULL') AS null_texts, count(*) FILTER (WHERE regexp_full_match(end_station_id, '\s*')) AS blanks FROM ride_log
UNION ALL
SELECT 'end_station_name' AS column_name, count(*) FILTER (WHERE end_station_name IS NULL) AS nulls, count(*) FILTER (WHERE end_station_name = 'NULL') AS null_texts, count(*) FILTER (WHERE regexp_full_match(end_station_name, '\s*')) AS blanks FROM ride_log
UNION ALL
SELECT 'end_station_lat' AS column_name, count(*) FILTER (WHERE end_station_lat IS NULL) AS nulls, count(*) FILTER (WHERE end_station_lat = 'NULL') AS null_texts, count(*) FILTER (WHERE regexp_full_match(end_station_lat, '\s*')) AS blanks FROM ride_log
UNION ALL
SELECT 'end_station_lon' AS column_name, count(*) FILTER (WHERE end_station_lon IS NULL) AS nulls, count(*) FILTER (WHERE end_station_lon = 'NULL') AS null_texts, count(*) FILTER (WHERE regexp_full_match(end_station_lon, '\s*')) AS blanks FROM ride_log
UNION ALL
SELECT 'bike_id' AS column_name, count(*) FILTER (WHERE bike_id IS NULL) AS nulls, count(*) FILTER (WHERE bike_id = 'NULL') AS null_texts, count(*) FILTER (WHERE regexp_full_match(bike_id, '\s*')) AS blanks FROM ride_log
UNION ALL
SELECT 'user_type' AS column_name, count(*) FILTER (WHERE user_type IS NULL) AS nulls, count(*) FILTER (WHERE user_type = 'NULL') AS null_texts, count(*) FILTER (WHERE regexp_full_match(user_type, '\s*')) AS blanks FROM ride_log
UNION ALL
SELECT 'birth_year' AS column_name, count(*) FILTER (WHERE birth_year IS NULL) AS nulls, count(*) FILTER (WHERE birth_year = 'NULL') AS null_texts, count(*) FILTER (WHERE regexp_full_match(birth_year, '\s*')) AS blanks FROM ride_log
UNION ALL
SELECT 'gender' AS column_name, count(*) FILTER (WHERE gender IS NULL) AS nulls, count(*) FILTER (WHERE gender = 'NULL') AS null_texts, count(*) FILTER (WHERE regexp_full_match(gender, '\s*')) AS blanks FROM ride_log
UNION ALL
SELECT 'file_name' AS column_name, count(*) FILTER (WHERE file_name IS NULL) AS nulls, count(*) FILTER (WHERE file_name = 'NULL') AS null_texts, count(*) FILTER (WHERE regexp_full_match(file_name, '\s*')) AS blanks FROM ride_log
