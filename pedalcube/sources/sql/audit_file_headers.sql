-- uses:
WITH files AS (SELECT DISTINCT file_name FROM feed_lines),
header AS (
  SELECT file_name,
    CASE WHEN line <> '' THEN list_transform(
      regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
      lambda x: nullif(CASE WHEN starts_with(x, '"') AND ends_with(x, '"') AND length(x) >= 2
                       THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END, '')) END AS fields
  FROM feed_lines WHERE line_no = 1
)
SELECT f.file_name,
       h.fields[1] AS header_01,
       h.fields[2] AS header_02,
       h.fields[3] AS header_03,
       h.fields[4] AS header_04,
       h.fields[5] AS header_05,
       h.fields[6] AS header_06,
       h.fields[7] AS header_07,
       h.fields[8] AS header_08,
       h.fields[9] AS header_09,
       h.fields[10] AS header_10,
       h.fields[11] AS header_11,
       h.fields[12] AS header_12,
       h.fields[13] AS header_13,
       h.fields[14] AS header_14,
       h.fields[15] AS header_15
FROM files f LEFT JOIN header h ON f.file_name = h.file_name
