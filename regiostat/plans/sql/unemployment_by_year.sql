-- Annual unemployment rate per area and year as the mean of its four quarters.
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
  SELECT code, label, year,
         (max(rate) FILTER (WHERE quarter = 1) + max(rate) FILTER (WHERE quarter = 2)
          + max(rate) FILTER (WHERE quarter = 3) + max(rate) FILTER (WHERE quarter = 4)) / 4 AS m,
         CAST(count(rate) AS INTEGER) AS quarters
  FROM jq GROUP BY 1, 2, 3
)
SELECT code, label, year, CAST(round(CAST(CAST((m) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS annual_rate, quarters FROM g
