-- uses: staged_ride_log trip_tables
SELECT * FROM scored WHERE z_score > 2.9
