-- Where the lines of each file set went, and the rows of its typed table.
SELECT 'vote_lines' AS table_name, count(*) AS lines,
       count(*) FILTER (WHERE line IS NOT DISTINCT FROM (SELECT arg_min(line, source_file) FROM vote_lines WHERE line_no = 1)) AS headers,
       count(*) FILTER (WHERE line IS DISTINCT FROM (SELECT arg_min(line, source_file) FROM vote_lines WHERE line_no = 1) AND NOT len(string_split(line, ';')) >= 105) AS quarantined,
       count(*) FILTER (WHERE line IS DISTINCT FROM (SELECT arg_min(line, source_file) FROM vote_lines WHERE line_no = 1) AND len(string_split(line, ';')) >= 105) AS accepted,
       (SELECT count(DISTINCT array_to_string(string_split(line, ';')[1:105], ';')) FROM vote_lines WHERE line IS DISTINCT FROM (SELECT arg_min(line, source_file) FROM vote_lines WHERE line_no = 1) AND len(string_split(line, ';')) >= 105) AS rows_written
FROM vote_lines
UNION ALL
SELECT 'offence_lines' AS table_name, count(*) AS lines,
       count(*) FILTER (WHERE line IS NOT DISTINCT FROM (SELECT arg_min(line, source_file) FROM offence_lines WHERE line_no = 1)) AS headers,
       count(*) FILTER (WHERE line IS DISTINCT FROM (SELECT arg_min(line, source_file) FROM offence_lines WHERE line_no = 1) AND NOT len(string_split(line, ';')) >= 12) AS quarantined,
       count(*) FILTER (WHERE line IS DISTINCT FROM (SELECT arg_min(line, source_file) FROM offence_lines WHERE line_no = 1) AND len(string_split(line, ';')) >= 12) AS accepted,
       (SELECT count(DISTINCT line) FROM offence_lines WHERE line IS DISTINCT FROM (SELECT arg_min(line, source_file) FROM offence_lines WHERE line_no = 1) AND len(string_split(line, ';')) >= 12) AS rows_written
FROM offence_lines
UNION ALL
SELECT 'jobless_lines' AS table_name, count(*) AS lines,
       count(*) FILTER (WHERE line IS NOT DISTINCT FROM (SELECT arg_min(line, source_file) FROM jobless_lines WHERE line_no = 1)) AS headers,
       count(*) FILTER (WHERE line IS DISTINCT FROM (SELECT arg_min(line, source_file) FROM jobless_lines WHERE line_no = 1) AND NOT len(string_split(line, ';')) >= 162) AS quarantined,
       count(*) FILTER (WHERE line IS DISTINCT FROM (SELECT arg_min(line, source_file) FROM jobless_lines WHERE line_no = 1) AND len(string_split(line, ';')) >= 162) AS accepted,
       (SELECT 160 * count(*) FROM jobless_lines WHERE line IS DISTINCT FROM (SELECT arg_min(line, source_file) FROM jobless_lines WHERE line_no = 1) AND len(string_split(line, ';')) >= 162) AS rows_written
FROM jobless_lines
UNION ALL
SELECT 'wage_lines' AS table_name, count(*) AS lines,
       count(*) FILTER (WHERE line IS NOT DISTINCT FROM (SELECT arg_min(line, source_file) FROM wage_lines WHERE line_no = 1)) AS headers,
       count(*) FILTER (WHERE line IS DISTINCT FROM (SELECT arg_min(line, source_file) FROM wage_lines WHERE line_no = 1) AND NOT len(string_split(line, ';')) >= 19) AS quarantined,
       count(*) FILTER (WHERE line IS DISTINCT FROM (SELECT arg_min(line, source_file) FROM wage_lines WHERE line_no = 1) AND len(string_split(line, ';')) >= 19) AS accepted,
       (SELECT count(DISTINCT line) FROM wage_lines WHERE line IS DISTINCT FROM (SELECT arg_min(line, source_file) FROM wage_lines WHERE line_no = 1) AND len(string_split(line, ';')) >= 19) AS rows_written
FROM wage_lines
UNION ALL
SELECT 'dept_lines' AS table_name, count(*) AS lines,
       count(*) FILTER (WHERE line IS NOT DISTINCT FROM (SELECT arg_min(line, source_file) FROM dept_lines WHERE line_no = 1)) AS headers,
       count(*) FILTER (WHERE line IS DISTINCT FROM (SELECT arg_min(line, source_file) FROM dept_lines WHERE line_no = 1) AND NOT len(string_split(line, ';')) >= 4) AS quarantined,
       count(*) FILTER (WHERE line IS DISTINCT FROM (SELECT arg_min(line, source_file) FROM dept_lines WHERE line_no = 1) AND len(string_split(line, ';')) >= 4) AS accepted,
       (SELECT count(DISTINCT line) FROM dept_lines WHERE line IS DISTINCT FROM (SELECT arg_min(line, source_file) FROM dept_lines WHERE line_no = 1) AND len(string_split(line, ';')) >= 4) AS rows_written
FROM dept_lines
