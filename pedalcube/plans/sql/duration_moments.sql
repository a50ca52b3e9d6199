-- uses: staged_ride_log trip_tables
SELECT n_trips, mean_sec, sd_sec, mean_sec + 2.9 * sd_sec AS cutoff_sec FROM moments
