-- uses: staged_ride_log
WITH tagged AS (
  SELECT file_name,
         left(regexp_replace(file_name, '[^0-9]', '', 'g'), 6) AS file_period,
         strftime(CASE WHEN regexp_matches(left(start_time, 4), '[^0-9]')
           THEN strptime(regexp_replace(start_time, '\.[0-9]+$', ''), ['%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M'])
           ELSE strptime(regexp_replace(start_time, '\.[0-9]+$', ''), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) END, '%Y%m') AS start_period
  FROM ride_log
)
SELECT file_name, file_period, start_period, count(*) AS no_rows
FROM tagged WHERE start_period <> file_period GROUP BY 1, 2, 3
