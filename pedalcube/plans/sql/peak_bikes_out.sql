-- uses: staged_ride_log ride_times
-- The number out can only rise at a trip's start, and each day begins with those out at midnight.
WITH moments AS (
  SELECT start_time AS moment FROM rides WHERE start_time < end_time
  UNION
  SELECT unnest(generate_series(date_trunc('day', start_time) + INTERVAL 1 DAY, end_time, INTERVAL 1 DAY)) FROM rides WHERE start_time < end_time
),
levels AS (
  SELECT moment, count(DISTINCT bike_id) AS bikes
  FROM moments JOIN rides ON start_time <= moment AND moment < end_time
  GROUP BY moment
),
ranked AS (
  SELECT moment, bikes, row_number() OVER (PARTITION BY CAST(moment AS DATE) ORDER BY bikes DESC, moment) AS place FROM levels
)
SELECT CAST(moment AS DATE) AS ride_date, bikes AS peak_bikes, moment AS peak_at FROM ranked WHERE place = 1
