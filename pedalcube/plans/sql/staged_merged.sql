-- Staged records with re-delivered files replaced by their latest delivery.
winners AS (
  SELECT file_name, batch_id
  FROM (SELECT DISTINCT file_name, batch_id, delivered_at FROM ride_resend)
  QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY delivered_at DESC, batch_id DESC) = 1
),
staged AS (
  SELECT trip_duration, start_time, stop_time, start_station_id, start_station_name,
         start_station_lat, start_station_lon, end_station_id, end_station_name,
         end_station_lat, end_station_lon, bike_id, user_type, birth_year, gender, file_name
  FROM ride_log
  WHERE file_name NOT IN (SELECT file_name FROM winners)
  UNION ALL
  SELECT r.trip_duration, r.start_time, r.stop_time, r.start_station_id, r.start_station_name,
         r.start_station_lat, r.start_station_lon, r.end_station_id, r.end_station_name,
         r.end_station_lat, r.end_station_lon, r.bike_id, r.user_type, r.birth_year, r.gender,
         r.file_name
  FROM ride_resend r
  JOIN winners w ON r.file_name = w.file_name AND r.batch_id = w.batch_id
)
