-- uses: staged_ride_log trip_tables
WITH counts AS (
  SELECT 1 AS step_no, 'staged' AS step, (SELECT count(*) FROM staged) AS rows_left
  UNION ALL SELECT 2, 'typed', (SELECT count(*) FROM typed)
  UNION ALL SELECT 3, 'known_user_gender', (SELECT count(*) FROM known)
  UNION ALL SELECT 4, 'duration_ok',
    (SELECT count(*) FROM scored WHERE NOT coalesce(z_score > 2.9 OR trip_duration_sec < 180, false))
  UNION ALL SELECT 5, 'age_ok', (SELECT count(*) FROM facts)
)
SELECT CAST(step_no AS INTEGER) AS step_no, step, CAST(rows_left AS BIGINT) AS rows_left,
       CAST(coalesce(lag(rows_left) OVER (ORDER BY step_no) - rows_left, 0) AS BIGINT) AS rows_removed
FROM counts
