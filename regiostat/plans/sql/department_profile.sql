-- One profile row per lookup department.
WITH vh AS (SELECT arg_min(line, source_file) AS h FROM vote_lines WHERE line_no = 1),
sl AS (
  SELECT DISTINCT array_to_string(string_split(line, ';')[1:105], ';') AS line
  FROM vote_lines, vh
  WHERE line IS DISTINCT FROM h AND len(string_split(line, ';')) >= 105
),
st AS (
  SELECT f[1] AS dept_code, f[2] AS dept_name, f[3] AS constituency, f[5] AS commune_code,
         f[6] AS commune_name, f[7] AS station_code,
         CASE WHEN regexp_full_match(trim(f[8]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[8]) AS INTEGER) END AS registered,
         CASE WHEN regexp_full_match(trim(f[11]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[11]) AS INTEGER) END AS voters,
         CASE WHEN regexp_full_match(trim(f[13]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[13]) AS INTEGER) END AS blank,
         CASE WHEN regexp_full_match(trim(f[16]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[16]) AS INTEGER) END AS invalid,
         CASE WHEN regexp_full_match(trim(f[19]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[19]) AS INTEGER) END AS expressed,
         [CASE WHEN regexp_full_match(trim(f[26]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[26]) AS INTEGER) END, CASE WHEN regexp_full_match(trim(f[33]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[33]) AS INTEGER) END, CASE WHEN regexp_full_match(trim(f[40]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[40]) AS INTEGER) END, CASE WHEN regexp_full_match(trim(f[47]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[47]) AS INTEGER) END, CASE WHEN regexp_full_match(trim(f[54]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[54]) AS INTEGER) END, CASE WHEN regexp_full_match(trim(f[61]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[61]) AS INTEGER) END, CASE WHEN regexp_full_match(trim(f[68]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[68]) AS INTEGER) END, CASE WHEN regexp_full_match(trim(f[75]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[75]) AS INTEGER) END, CASE WHEN regexp_full_match(trim(f[82]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[82]) AS INTEGER) END, CASE WHEN regexp_full_match(trim(f[89]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[89]) AS INTEGER) END, CASE WHEN regexp_full_match(trim(f[96]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[96]) AS INTEGER) END, CASE WHEN regexp_full_match(trim(f[103]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[103]) AS INTEGER) END] AS votes,
         [CASE WHEN regexp_full_match(trim(f[28]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(f[28]) AS DOUBLE) END, CASE WHEN regexp_full_match(trim(f[35]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(f[35]) AS DOUBLE) END, CASE WHEN regexp_full_match(trim(f[42]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(f[42]) AS DOUBLE) END, CASE WHEN regexp_full_match(trim(f[49]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(f[49]) AS DOUBLE) END, CASE WHEN regexp_full_match(trim(f[56]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(f[56]) AS DOUBLE) END, CASE WHEN regexp_full_match(trim(f[63]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(f[63]) AS DOUBLE) END, CASE WHEN regexp_full_match(trim(f[70]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(f[70]) AS DOUBLE) END, CASE WHEN regexp_full_match(trim(f[77]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(f[77]) AS DOUBLE) END, CASE WHEN regexp_full_match(trim(f[84]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(f[84]) AS DOUBLE) END, CASE WHEN regexp_full_match(trim(f[91]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(f[91]) AS DOUBLE) END, CASE WHEN regexp_full_match(trim(f[98]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(f[98]) AS DOUBLE) END, CASE WHEN regexp_full_match(trim(f[105]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(f[105]) AS DOUBLE) END] AS share_exp,
         f
  FROM (SELECT string_split(line, ';') AS f FROM sl)
),
dv AS (
  SELECT dept_code, k AS panel, CAST(sum(coalesce(votes[k], 0)) AS BIGINT) AS votes,
         CAST(sum(coalesce(expressed, 0)) AS BIGINT) AS expressed
  FROM st, range(1, 13) t(k)
  GROUP BY dept_code, k
),
jh AS (SELECT arg_min(line, source_file) AS h FROM jobless_lines WHERE line_no = 1),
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
dr AS (SELECT code, max(r21) AS r21 FROM pl WHERE code IN (SELECT code FROM codes) AND r21 IS NOT NULL GROUP BY code),
wh AS (SELECT arg_min(line, source_file) AS h FROM wage_lines WHERE line_no = 1),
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
),
oh AS (SELECT arg_min(line, source_file) AS h FROM offence_lines WHERE line_no = 1),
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
cy AS (SELECT * FROM ox WHERE year BETWEEN 16 AND 22 AND count IS NOT NULL),
lk AS (
  SELECT f[3] AS dept_code, min(f[4]) AS dept_name
  FROM (SELECT string_split(line, ';') AS f FROM dept_lines, dh
        WHERE line IS DISTINCT FROM h AND len(string_split(line, ';')) >= 4)
  GROUP BY 1
),
tu AS (
  SELECT dept_code, CASE WHEN (sum(coalesce(registered, 0))) <> 0 THEN CAST(round(CAST(CAST((100.0 * (sum(coalesce(voters, 0))) / (sum(coalesce(registered, 0)))) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) END AS turnout
  FROM st GROUP BY 1
),
tt AS (
  SELECT dept_code, arg_min(panel, (-votes, panel)) AS leader_panel,
         arg_min(CASE WHEN (expressed) <> 0 THEN CAST(round(CAST(CAST((100.0 * (votes) / (expressed)) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) END, (-votes, panel)) AS leader_share
  FROM dv WHERE expressed > 0 GROUP BY 1
),
wg AS (SELECT dept_code, max(wage_all) AS wage_all FROM w GROUP BY 1),
o21 AS (SELECT dept, sum(count) AS offences FROM cy WHERE year = 21 GROUP BY 1),
pop AS (
  SELECT dept, coalesce(sum(p), 0) AS population
  FROM (SELECT commune, any_value(dept) AS dept, max(population) AS p FROM ox WHERE year = 21 GROUP BY 1)
  GROUP BY 1
),
orate AS (
  SELECT pop.dept AS dept_code, CASE WHEN (pop.population) <> 0 THEN CAST(round(CAST(CAST((1000.0 * (o21.offences) / (pop.population)) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) END AS offence_rate
  FROM pop LEFT JOIN o21 ON pop.dept = o21.dept
)
SELECT lk.dept_code, lk.dept_name, tu.turnout, CAST(tt.leader_panel AS INTEGER) AS leader_panel, tt.leader_share,
       CAST(round(CAST(CAST((dr.r21) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS unemployment_2021, wg.wage_all, orate.offence_rate
FROM lk
LEFT JOIN tu ON lk.dept_code = tu.dept_code
LEFT JOIN tt ON lk.dept_code = tt.dept_code
LEFT JOIN dr ON lk.dept_code = dr.code
LEFT JOIN wg ON lk.dept_code = wg.dept_code
LEFT JOIN orate ON lk.dept_code = orate.dept_code
