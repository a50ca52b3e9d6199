-- uses: staged_ride_log
SELECT file_name, count(*) AS no_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM ride_log d WHERE d.file_name = r.file_name)) AS no_distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ride_log d WHERE d.file_name = r.file_name)) AS no_repeated_rows
FROM ride_log r GROUP BY file_name
