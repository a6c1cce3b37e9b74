-- Exact median and range of departmental rates for every quarter.
WITH jh AS (SELECT arg_min(line, source_file) AS h FROM jobless_lines WHERE line_no = 1),
jd AS (
  SELECT string_split(line, ';') AS f FROM jobless_lines, jh
  WHERE line IS DISTINCT FROM h AND len(string_split(line, ';')) >= 162
),
jr AS (
  SELECT f[1] AS code, f[2] AS label, CAST(1982 + (i - 1) // 4 AS INTEGER) AS year,
         CAST((i - 1) % 4 + 1 AS INTEGER) AS quarter, CASE WHEN regexp_full_match(trim(f[2 + i]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(f[2 + i]) AS DOUBLE) END AS rate
  FROM jd, range(1, 161) t(i)
),
jq AS (SELECT DISTINCT * FROM jr),
dh AS (SELECT arg_min(line, source_file) AS h FROM dept_lines WHERE line_no = 1),
codes AS (
  SELECT DISTINCT string_split(line, ';')[3] AS code FROM dept_lines, dh
  WHERE line IS DISTINCT FROM h AND len(string_split(line, ';')) >= 4
)
SELECT year, quarter, count(*) AS departments, CAST(median(rate) AS DOUBLE) AS median_rate,
       min(rate) AS min_rate, max(rate) AS max_rate
FROM jq WHERE rate IS NOT NULL AND code IN (SELECT code FROM codes) GROUP BY 1, 2
