-- uses: staged_ride_log trip_tables
SELECT strftime(start_time, '%Y%m') AS period, user_type, count(*) AS no_trips FROM typed GROUP BY 1, 2
