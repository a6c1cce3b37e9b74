-- Per unemployment line: raw 2021 quarters and their double mean, rounded
-- half away from zero on the shortest decimal form.
WITH hdr AS (SELECT arg_min(line, source_file) AS h FROM jobless_lines WHERE line_no = 1),
d AS (
  SELECT string_split(line, ';') AS f
  FROM jobless_lines, hdr
  WHERE line IS DISTINCT FROM h AND len(string_split(line, ';')) >= 162
),
q AS (
  SELECT f[2] AS dept_name, f[159] AS q1, f[160] AS q2, f[161] AS q3, f[162] AS q4,
         (CASE WHEN regexp_full_match(trim(f[159]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(f[159]) AS DOUBLE) END
        + CASE WHEN regexp_full_match(trim(f[160]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(f[160]) AS DOUBLE) END
        + CASE WHEN regexp_full_match(trim(f[161]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(f[161]) AS DOUBLE) END
        + CASE WHEN regexp_full_match(trim(f[162]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(f[162]) AS DOUBLE) END) / 4 AS m
  FROM d
)
SELECT dept_name, q1, q2, q3, q4,
       CAST(round(CAST(CAST(m AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS unemployment_rate
FROM q
ORDER BY dept_name
