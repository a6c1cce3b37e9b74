-- Stations that appear on two or more full-width lines.
WITH vh AS (SELECT arg_min(line, source_file) AS h FROM vote_lines WHERE line_no = 1),
d AS (
  SELECT source_file, line_no, line, string_split(line, ';') AS f FROM vote_lines, vh
  WHERE line IS DISTINCT FROM h AND len(string_split(line, ';')) >= 105
)
SELECT f[1] AS dept_code, f[5] AS commune_code, f[7] AS station_code, count(*) AS lines,
       count(DISTINCT line) AS distinct_lines, count(DISTINCT source_file) AS files
FROM d GROUP BY 1, 2, 3 HAVING count(*) >= 2
