-- uses: feed_split
SELECT file_name, line_no, CAST(len(fields) AS INTEGER) AS n_fields FROM split_lines WHERE len(fields) <> 15
