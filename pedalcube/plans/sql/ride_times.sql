-- Bike, times and stations of every staged record, uncleaned.
rides AS (
  SELECT
    CAST(bike_id AS INTEGER) AS bike_id,
    CASE WHEN regexp_matches(left(start_time, 4), '[^0-9]')
         THEN strptime(regexp_replace(start_time, '\.[0-9]+$', ''), ['%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M'])
         ELSE strptime(regexp_replace(start_time, '\.[0-9]+$', ''), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M'])
    END AS start_time,
    CASE WHEN regexp_matches(left(stop_time, 4), '[^0-9]')
         THEN strptime(regexp_replace(stop_time, '\.[0-9]+$', ''), ['%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M'])
         ELSE strptime(regexp_replace(stop_time, '\.[0-9]+$', ''), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M'])
    END AS end_time,
    CAST(nullif(start_station_id, 'NULL') AS INTEGER) AS start_station,
    CAST(nullif(end_station_id, 'NULL') AS INTEGER) AS end_station
  FROM staged
)
