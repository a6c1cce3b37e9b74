-- Department lookup with the number of distinct names per code.
WITH dh AS (SELECT arg_min(line, source_file) AS h FROM dept_lines WHERE line_no = 1),
dl AS (
  SELECT DISTINCT line FROM dept_lines, dh
  WHERE line IS DISTINCT FROM h AND len(string_split(line, ';')) >= 4
),
d AS (
  SELECT f[1] AS region_code, f[2] AS chief_town, f[3] AS dept_code, f[4] AS dept_name
  FROM (SELECT string_split(line, ';') AS f FROM dl)
)
SELECT region_code, chief_town, dept_code, dept_name,
       count(DISTINCT dept_name) OVER (PARTITION BY dept_code) AS names
FROM d
