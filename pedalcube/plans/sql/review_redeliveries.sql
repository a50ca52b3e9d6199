-- uses: staged_merged
WITH sides AS (
  SELECT 1 AS side, * FROM ride_log WHERE file_name IN (SELECT file_name FROM winners)
  UNION ALL
  SELECT 2 AS side, * FROM staged WHERE file_name IN (SELECT file_name FROM winners)
),
cells AS (
  SELECT * FROM sides UNPIVOT INCLUDE NULLS (
    cell FOR changed IN (trip_duration, start_station_id, start_station_name, start_station_lat, start_station_lon, end_station_id,
                         end_station_name, end_station_lat, end_station_lon, user_type, birth_year, gender)
  )
),
compared AS (
  SELECT file_name, bike_id, start_time, stop_time, changed,
         count(*) FILTER (side = 1) AS rows_before, count(*) FILTER (side = 2) AS rows_after,
         list_sort(list(DISTINCT coalesce('=' || cell, '')) FILTER (side = 1))
           <> list_sort(list(DISTINCT coalesce('=' || cell, '')) FILTER (side = 2)) AS differs
  FROM cells GROUP BY ALL
),
trips AS (
  SELECT file_name, bike_id, start_time, stop_time, any_value(rows_before) AS rows_before, any_value(rows_after) AS rows_after,
         list_filter(
           ['trip_duration', 'start_station_id', 'start_station_name', 'start_station_lat', 'start_station_lon', 'end_station_id',
            'end_station_name', 'end_station_lat', 'end_station_lon', 'user_type', 'birth_year', 'gender'],
           lambda name: list_contains(coalesce(list(changed) FILTER (differs AND rows_before > 0 AND rows_after > 0), []), name)
         ) AS corrected_columns
  FROM compared GROUP BY file_name, bike_id, start_time, stop_time
)
SELECT * FROM trips WHERE rows_before <> rows_after OR len(corrected_columns) > 0
