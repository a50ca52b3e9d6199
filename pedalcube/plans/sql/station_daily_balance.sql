-- uses: staged_ride_log trip_tables
WITH window_trips AS (
  SELECT * FROM facts
  WHERE start_time BETWEEN TIMESTAMP '2019-06-01 00:00:00' AND TIMESTAMP '2020-05-31 00:00:00'
),
dep AS (SELECT CAST(start_time AS DATE) AS trip_date, start_station_id AS station_id, count(*) AS n FROM window_trips GROUP BY 1, 2),
arr AS (SELECT CAST(start_time AS DATE) AS trip_date, end_station_id AS station_id, count(*) AS n FROM window_trips GROUP BY 1, 2)
SELECT coalesce(dep.trip_date, arr.trip_date) AS trip_date,
       coalesce(dep.station_id, arr.station_id) AS station_id,
       CAST(coalesce(dep.n, 0) AS BIGINT) AS departures,
       CAST(coalesce(arr.n, 0) AS BIGINT) AS arrivals,
       CAST(coalesce(dep.n, 0) - coalesce(arr.n, 0) AS BIGINT) AS net_flow
FROM dep FULL OUTER JOIN arr ON dep.trip_date = arr.trip_date AND dep.station_id = arr.station_id
