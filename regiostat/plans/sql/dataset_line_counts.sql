-- Per file set: files, header copies, blank, short, data and distinct data lines.
WITH tg AS (
  SELECT 'vote_lines' AS table_name, source_file, line_no, line, len(string_split(line, ';')) AS n,
         CASE WHEN line IS NOT DISTINCT FROM (SELECT arg_min(line, source_file) FROM vote_lines WHERE line_no = 1) THEN 'header'
              WHEN line = '' THEN 'blank'
              WHEN len(string_split(line, ';')) < 105 THEN 'short' ELSE 'data' END AS kind
  FROM vote_lines
  UNION ALL
  SELECT 'offence_lines' AS table_name, source_file, line_no, line, len(string_split(line, ';')) AS n,
         CASE WHEN line IS NOT DISTINCT FROM (SELECT arg_min(line, source_file) FROM offence_lines WHERE line_no = 1) THEN 'header'
              WHEN line = '' THEN 'blank'
              WHEN len(string_split(line, ';')) < 12 THEN 'short' ELSE 'data' END AS kind
  FROM offence_lines
  UNION ALL
  SELECT 'jobless_lines' AS table_name, source_file, line_no, line, len(string_split(line, ';')) AS n,
         CASE WHEN line IS NOT DISTINCT FROM (SELECT arg_min(line, source_file) FROM jobless_lines WHERE line_no = 1) THEN 'header'
              WHEN line = '' THEN 'blank'
              WHEN len(string_split(line, ';')) < 162 THEN 'short' ELSE 'data' END AS kind
  FROM jobless_lines
  UNION ALL
  SELECT 'wage_lines' AS table_name, source_file, line_no, line, len(string_split(line, ';')) AS n,
         CASE WHEN line IS NOT DISTINCT FROM (SELECT arg_min(line, source_file) FROM wage_lines WHERE line_no = 1) THEN 'header'
              WHEN line = '' THEN 'blank'
              WHEN len(string_split(line, ';')) < 19 THEN 'short' ELSE 'data' END AS kind
  FROM wage_lines
  UNION ALL
  SELECT 'dept_lines' AS table_name, source_file, line_no, line, len(string_split(line, ';')) AS n,
         CASE WHEN line IS NOT DISTINCT FROM (SELECT arg_min(line, source_file) FROM dept_lines WHERE line_no = 1) THEN 'header'
              WHEN line = '' THEN 'blank'
              WHEN len(string_split(line, ';')) < 4 THEN 'short' ELSE 'data' END AS kind
  FROM dept_lines
)
SELECT table_name, count(DISTINCT source_file) AS files, count(*) AS total_lines,
       count(*) FILTER (WHERE kind = 'header') AS header_lines,
       count(*) FILTER (WHERE kind = 'blank') AS blank_lines,
       count(*) FILTER (WHERE kind = 'short') AS short_lines,
       count(*) FILTER (WHERE kind = 'data') AS data_lines,
       count(DISTINCT line) FILTER (WHERE kind = 'data') AS distinct_data_lines
FROM tg GROUP BY table_name
