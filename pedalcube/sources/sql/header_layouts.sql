-- uses:
SELECT line AS header, count(DISTINCT file_name) AS no_files, min(file_name) AS first_file
FROM feed_lines WHERE line_no = 1 GROUP BY line
