-- uses: staged_ride_log ride_times
WITH followed AS (
  SELECT *, lead(start_station) OVER trips AS next_station, lead(start_time) OVER trips AS next_time
  FROM (SELECT DISTINCT * FROM rides)
  WINDOW trips AS (PARTITION BY bike_id ORDER BY start_time, end_time, start_station NULLS LAST, end_station NULLS LAST)
)
SELECT bike_id, end_station AS from_station_id, next_station AS to_station_id, end_time AS parked_at, next_time AS ridden_at
FROM followed
WHERE end_station <> next_station AND next_time >= end_time
