-- uses: staged_ride_log trip_tables
SELECT * FROM typed
