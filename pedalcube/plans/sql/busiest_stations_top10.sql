-- uses: staged_ride_log trip_tables
WITH dep AS (
  SELECT period, start_station_id, count(*) AS no_trips
  FROM facts
  WHERE start_time BETWEEN TIMESTAMP '2019-06-01 00:00:00' AND TIMESTAMP '2020-05-31 00:00:00'
  GROUP BY period, start_station_id
),
ranked AS (
  SELECT period,
         CAST(row_number() OVER (PARTITION BY period ORDER BY no_trips DESC, start_station_id ASC) AS INTEGER) AS rank,
         start_station_id, no_trips
  FROM dep
)
SELECT * FROM ranked WHERE rank <= 10
