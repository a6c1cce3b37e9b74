-- Straight-line projection of 2022 quarters from the last eight quarters.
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
g AS (
  SELECT code, label, count(rate) AS n, count(*) AS c,
         regr_slope(rate, (year - 2020) * 4 + quarter) AS b,
         regr_intercept(rate, (year - 2020) * 4 + quarter) AS a
  FROM jq WHERE year IN (2020, 2021) GROUP BY 1, 2
)
SELECT code, label, CAST(q AS INTEGER) AS quarter, a + b * (8 + q) AS forecast, b AS slope
FROM g, range(1, 5) t(q) WHERE n = 8 AND c = 8
