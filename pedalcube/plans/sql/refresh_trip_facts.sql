-- uses: staged_merged trip_tables
SELECT * FROM facts
