-- The 100 (commune, year) groups with the most positive counts in year 21;
-- year and count truncated toward zero for the tests, summed as written.
WITH hdr AS (SELECT arg_min(line, source_file) AS h FROM offence_lines WHERE line_no = 1),
d AS (
  SELECT string_split(line, ';') AS f
  FROM offence_lines, hdr
  WHERE line IS DISTINCT FROM h AND len(string_split(line, ';')) >= 6
),
n AS (
  SELECT f[1] AS commune_code, f[2] AS year,
         CASE WHEN regexp_full_match(trim(f[2]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
              THEN CAST(trunc(TRY_CAST(trim(f[2]) AS DECIMAL(38, 6))) AS BIGINT) END AS y,
         CASE WHEN regexp_full_match(trim(f[6]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
              THEN TRY_CAST(trim(f[6]) AS DECIMAL(28, 6)) END AS c
  FROM d
)
SELECT commune_code, year, CAST(sum(c) AS DOUBLE) AS offences
FROM n
WHERE y = 21 AND CAST(trunc(c) AS BIGINT) > 0
GROUP BY commune_code, year
ORDER BY offences DESC, commune_code, year
LIMIT 100
