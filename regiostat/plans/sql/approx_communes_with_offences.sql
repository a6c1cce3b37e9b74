-- Distinct communes with positive offences per department and year (exact count).
WITH oh AS (SELECT arg_min(line, source_file) AS h FROM offence_lines WHERE line_no = 1),
ol AS (
  SELECT DISTINCT line FROM offence_lines, oh
  WHERE line IS DISTINCT FROM h AND len(string_split(line, ';')) >= 12
),
oc AS (
  SELECT f[1] AS commune_code, CAST(CASE WHEN regexp_full_match(trim(f[2]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(trim(f[2]) AS DECIMAL(38, 6))) AS BIGINT) END AS INTEGER) AS year, f[3] AS offence_class,
         f[4] AS unit, f[5] AS published, CASE WHEN regexp_full_match(trim(f[6]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[6]) AS INTEGER) END AS count, CASE WHEN regexp_full_match(trim(f[7]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[7]) AS INTEGER) END AS population,
         CASE WHEN regexp_full_match(trim(f[9]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[9]) AS INTEGER) END AS dwellings, CASE WHEN regexp_full_match(trim(f[11]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[11]) AS INTEGER) END AS month, f[12] AS service
  FROM (SELECT string_split(line, ';') AS f FROM ol)
),
ox AS (
  SELECT *, trim(commune_code) AS commune,
         CASE WHEN trim(commune_code) LIKE '97%' THEN substr(trim(commune_code), 1, 3)
              ELSE substr(trim(commune_code), 1, 2) END AS dept
  FROM oc
),
cy AS (SELECT * FROM ox WHERE year BETWEEN 16 AND 22 AND count IS NOT NULL)
SELECT dept AS dept_code, CAST(year + 2000 AS INTEGER) AS year, CAST(count(DISTINCT commune) AS DOUBLE) AS communes_est
FROM cy WHERE count > 0 GROUP BY 1, 2
