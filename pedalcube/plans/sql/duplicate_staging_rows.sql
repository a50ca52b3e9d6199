-- uses: staged_ride_log
SELECT *, count(*) AS copies FROM ride_log GROUP BY ALL HAVING count(*) >= 2
