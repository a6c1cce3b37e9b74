-- Every line of the five file sets.
SELECT 'vote_lines' AS table_name, source_file, line_no, line FROM vote_lines
UNION ALL
SELECT 'offence_lines' AS table_name, source_file, line_no, line FROM offence_lines
UNION ALL
SELECT 'jobless_lines' AS table_name, source_file, line_no, line FROM jobless_lines
UNION ALL
SELECT 'wage_lines' AS table_name, source_file, line_no, line FROM wage_lines
UNION ALL
SELECT 'dept_lines' AS table_name, source_file, line_no, line FROM dept_lines
