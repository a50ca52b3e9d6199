-- uses: staged_ride_log
SELECT file_name, count(*) AS no_rows,
       count(*) FILTER (WHERE regexp_matches(left(start_time, 4), '[^0-9]')) AS month_first,
       count(*) FILTER (WHERE NOT regexp_matches(left(start_time, 4), '[^0-9]')) AS year_first,
       count(*) FILTER (WHERE regexp_matches(start_time, '\.[0-9]+$')) AS fractional,
       count(*) FILTER (WHERE regexp_matches(regexp_replace(start_time, '\.[0-9]+$', ''), '(^|\s)[0-9]{1,2}:[0-9]{1,2}$')) AS no_seconds
FROM ride_log GROUP BY file_name
