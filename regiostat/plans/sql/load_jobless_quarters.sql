-- One row per unemployment line and quarter, 1982 Q1 to 2021 Q4.
WITH jh AS (SELECT arg_min(line, source_file) AS h FROM jobless_lines WHERE line_no = 1),
jd AS (
  SELECT string_split(line, ';') AS f FROM jobless_lines, jh
  WHERE line IS DISTINCT FROM h AND len(string_split(line, ';')) >= 162
),
jr AS (
  SELECT f[1] AS code, f[2] AS label, CAST(1982 + (i - 1) // 4 AS INTEGER) AS year,
         CAST((i - 1) % 4 + 1 AS INTEGER) AS quarter, CASE WHEN regexp_full_match(trim(f[2 + i]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(f[2 + i]) AS DOUBLE) END AS rate
  FROM jd, range(1, 161) t(i)
)
SELECT * FROM jr
