-- Record lines of the feed, split into unquoted fields.
split_lines AS (
  SELECT file_name, line_no,
    list_transform(
      regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
      lambda x: nullif(CASE WHEN starts_with(x, '"') AND ends_with(x, '"') AND length(x) >= 2
                       THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END, '')) AS fields
  FROM feed_lines
  WHERE line_no > 1 AND line <> ''
)
