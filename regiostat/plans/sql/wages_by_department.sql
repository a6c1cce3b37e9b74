-- Rounded 2018 wages joined to department names on the raw code.
WITH wh AS (SELECT arg_min(line, source_file) AS h FROM wage_lines WHERE line_no = 1),
dh AS (SELECT arg_min(line, source_file) AS h FROM dept_lines WHERE line_no = 1),
w AS (
  SELECT string_split(line, ';') AS f FROM wage_lines, wh
  WHERE line IS DISTINCT FROM h AND len(string_split(line, ';')) >= 19
),
dp AS (
  SELECT string_split(line, ';') AS g FROM dept_lines, dh
  WHERE line IS DISTINCT FROM h AND len(string_split(line, ';')) >= 4
)
SELECT g[4] AS dept_name,
       CASE WHEN regexp_full_match(trim(f[2]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN round(TRY_CAST(trim(f[2]) AS DECIMAL(38, 20)), 2)::DOUBLE END AS wage_all,
       CASE WHEN regexp_full_match(trim(f[3]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN round(TRY_CAST(trim(f[3]) AS DECIMAL(38, 20)), 2)::DOUBLE END AS wage_manager,
       CASE WHEN regexp_full_match(trim(f[4]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN round(TRY_CAST(trim(f[4]) AS DECIMAL(38, 20)), 2)::DOUBLE END AS wage_intermediate,
       CASE WHEN regexp_full_match(trim(f[5]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN round(TRY_CAST(trim(f[5]) AS DECIMAL(38, 20)), 2)::DOUBLE END AS wage_employee,
       CASE WHEN regexp_full_match(trim(f[6]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN round(TRY_CAST(trim(f[6]) AS DECIMAL(38, 20)), 2)::DOUBLE END AS wage_manual,
       CASE WHEN regexp_full_match(trim(f[17]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN round(TRY_CAST(trim(f[17]) AS DECIMAL(38, 20)), 2)::DOUBLE END AS wage_age_18_25,
       CASE WHEN regexp_full_match(trim(f[18]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN round(TRY_CAST(trim(f[18]) AS DECIMAL(38, 20)), 2)::DOUBLE END AS wage_age_26_50,
       CASE WHEN regexp_full_match(trim(f[19]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN round(TRY_CAST(trim(f[19]) AS DECIMAL(38, 20)), 2)::DOUBLE END AS wage_age_oldest
FROM w JOIN dp ON f[1] = g[3]
ORDER BY dept_name
