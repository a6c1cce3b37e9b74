-- Lookup departments ranked by 2021 annual unemployment.
WITH jh AS (SELECT arg_min(line, source_file) AS h FROM jobless_lines WHERE line_no = 1),
jd AS (
  SELECT string_split(line, ';') AS f FROM jobless_lines, jh
  WHERE line IS DISTINCT FROM h AND len(string_split(line, ';')) >= 162
),
jr AS (
  SELECT f[1] AS code, f[2] AS label, CAST(1982 + (i - 1) // 4 AS INTEGER) AS year,
         CAST((i - 1) % 4 + 1 AS INTEGER) AS quarter, CASE WHEN regexp_full_match(trim(f[2 + i]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(f[2 + i]) AS DECIMAL(18, 6)) END AS rate
  FROM jd, range(1, 161) t(i)
),
jq AS (SELECT DISTINCT * FROM jr),
dh AS (SELECT arg_min(line, source_file) AS h FROM dept_lines WHERE line_no = 1),
codes AS (
  SELECT DISTINCT string_split(line, ';')[3] AS code FROM dept_lines, dh
  WHERE line IS DISTINCT FROM h AND len(string_split(line, ';')) >= 4
),
pl AS (SELECT code, label, (max(rate) FILTER (WHERE year = 2021 AND quarter = 1) + max(rate) FILTER (WHERE year = 2021 AND quarter = 2) + max(rate) FILTER (WHERE year = 2021 AND quarter = 3) + max(rate) FILTER (WHERE year = 2021 AND quarter = 4)) * 0.25 AS r21 FROM jq GROUP BY 1, 2),
dr AS (SELECT code, max(r21) AS r21 FROM pl WHERE code IN (SELECT code FROM codes) AND r21 IS NOT NULL GROUP BY code)
SELECT code, CAST(round(CAST(CAST((r21) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS rate_2021, CAST(rank() OVER (ORDER BY r21 DESC) AS INTEGER) AS rank FROM dr
