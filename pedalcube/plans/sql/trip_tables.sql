-- Typed, enriched and cleaned trips over the staged records.
typed AS (
  SELECT
    CAST(trip_duration AS INTEGER) AS trip_duration_sec,
    CASE WHEN regexp_matches(left(start_time, 4), '[^0-9]')
         THEN strptime(regexp_replace(start_time, '\.[0-9]+$', ''), ['%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M'])
         ELSE strptime(regexp_replace(start_time, '\.[0-9]+$', ''), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M'])
    END AS start_time,
    CASE WHEN regexp_matches(left(stop_time, 4), '[^0-9]')
         THEN strptime(regexp_replace(stop_time, '\.[0-9]+$', ''), ['%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M'])
         ELSE strptime(regexp_replace(stop_time, '\.[0-9]+$', ''), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M'])
    END AS end_time,
    CAST(start_station_id AS INTEGER) AS start_station_id,
    CAST(end_station_id AS INTEGER) AS end_station_id,
    CAST(bike_id AS INTEGER) AS bike_id,
    user_type,
    CASE WHEN regexp_full_match(birth_year, '[0-9]+') THEN TRY_CAST(birth_year AS INTEGER) END AS birth_year,
    CASE WHEN regexp_full_match(gender, '[0-9]+') THEN TRY_CAST(gender AS INTEGER) END AS gender
  FROM staged
  WHERE start_station_id IS NOT NULL AND start_station_id <> 'NULL'
    AND end_station_id IS NOT NULL AND end_station_id <> 'NULL'
),
enriched AS (
  SELECT *,
    strftime(start_time, '%Y%m') AS period,
    strftime(start_time, '%Y') AS yr,
    CAST(year(start_time) - birth_year AS INTEGER) AS age,
    strftime(start_time, '%m') AS mnt
  FROM typed
),
known AS (
  SELECT * FROM enriched WHERE NOT coalesce(user_type IS NULL OR gender = 0, false)
),
duration_sums AS (
  SELECT count(trip_duration_sec) AS n,
         sum(CAST(trip_duration_sec AS HUGEINT)) AS sx,
         sum(CAST(trip_duration_sec AS HUGEINT) * CAST(trip_duration_sec AS HUGEINT)) AS sxx
  FROM known
),
moments AS (
  SELECT n AS n_trips,
    CASE WHEN n > 0 THEN CAST(CAST(sx AS VARCHAR) AS DOUBLE) / CAST(n AS DOUBLE) END AS mean_sec,
    CASE WHEN n >= 2 THEN sqrt(CAST(CAST(CAST(n AS HUGEINT) * sxx - sx * sx AS VARCHAR) AS DOUBLE)
                               / CAST(n * (n - 1) AS DOUBLE)) END AS sd_sec
  FROM duration_sums
),
scored AS (
  SELECT k.*,
    CASE WHEN m.sd_sec <> 0 THEN (CAST(k.trip_duration_sec AS DOUBLE) - m.mean_sec) / m.sd_sec END AS z_score
  FROM known k CROSS JOIN moments m
),
facts AS (
  SELECT trip_duration_sec, start_time, end_time, start_station_id, end_station_id, bike_id,
         user_type, birth_year, gender, period, yr, age, mnt
  FROM scored
  WHERE NOT coalesce(z_score > 2.9 OR trip_duration_sec < 180, false)
    AND NOT coalesce(age IS NULL OR age > 80, false)
)
