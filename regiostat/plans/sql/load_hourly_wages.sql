-- Typed wage table with a lookup-compatible department code.
WITH wh AS (SELECT arg_min(line, source_file) AS h FROM wage_lines WHERE line_no = 1),
wl AS (
  SELECT DISTINCT line FROM wage_lines, wh
  WHERE line IS DISTINCT FROM h AND len(string_split(line, ';')) >= 19
),
w AS (
  SELECT f[1] AS code, CASE WHEN length(f[1]) = 1 THEN '0' || f[1] ELSE f[1] END AS dept_code,
         CASE WHEN regexp_full_match(trim(f[2]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(f[2]) AS DOUBLE) END AS wage_all, CASE WHEN regexp_full_match(trim(f[3]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(f[3]) AS DOUBLE) END AS wage_manager, CASE WHEN regexp_full_match(trim(f[4]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(f[4]) AS DOUBLE) END AS wage_intermediate,
         CASE WHEN regexp_full_match(trim(f[5]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(f[5]) AS DOUBLE) END AS wage_employee, CASE WHEN regexp_full_match(trim(f[6]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(f[6]) AS DOUBLE) END AS wage_manual,
         CASE WHEN regexp_full_match(trim(f[7]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(f[7]) AS DOUBLE) END AS women_all, CASE WHEN regexp_full_match(trim(f[8]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(f[8]) AS DOUBLE) END AS women_manager, CASE WHEN regexp_full_match(trim(f[9]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(f[9]) AS DOUBLE) END AS women_intermediate,
         CASE WHEN regexp_full_match(trim(f[10]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(f[10]) AS DOUBLE) END AS women_employee, CASE WHEN regexp_full_match(trim(f[11]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(f[11]) AS DOUBLE) END AS women_manual,
         CASE WHEN regexp_full_match(trim(f[12]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(f[12]) AS DOUBLE) END AS men_all, CASE WHEN regexp_full_match(trim(f[13]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(f[13]) AS DOUBLE) END AS men_manager, CASE WHEN regexp_full_match(trim(f[14]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(f[14]) AS DOUBLE) END AS men_intermediate,
         CASE WHEN regexp_full_match(trim(f[15]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(f[15]) AS DOUBLE) END AS men_employee, CASE WHEN regexp_full_match(trim(f[16]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(f[16]) AS DOUBLE) END AS men_manual,
         CASE WHEN regexp_full_match(trim(f[17]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(f[17]) AS DOUBLE) END AS age_18_25, CASE WHEN regexp_full_match(trim(f[18]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(f[18]) AS DOUBLE) END AS age_26_50, CASE WHEN regexp_full_match(trim(f[19]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(f[19]) AS DOUBLE) END AS age_51_plus
  FROM (SELECT string_split(line, ';') AS f FROM wl)
)
SELECT * FROM w
