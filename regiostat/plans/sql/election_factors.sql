-- Six candidates' exact mean shares beside 2021 unemployment and 2018 wages
-- for 15 departments; vote lines join unemployment and wage lines on the raw code.
WITH vh AS (SELECT arg_min(line, source_file) AS h FROM vote_lines WHERE line_no = 1),
jh AS (SELECT arg_min(line, source_file) AS h FROM jobless_lines WHERE line_no = 1),
wh AS (SELECT arg_min(line, source_file) AS h FROM wage_lines WHERE line_no = 1),
v AS (
  SELECT string_split(line, ';') AS f FROM vote_lines, vh
  WHERE line IS DISTINCT FROM h AND len(string_split(line, ';')) >= 105
),
j AS (
  SELECT string_split(line, ';') AS g FROM jobless_lines, jh
  WHERE line IS DISTINCT FROM h AND len(string_split(line, ';')) >= 162
),
w AS (
  SELECT string_split(line, ';') AS e FROM wage_lines, wh
  WHERE line IS DISTINCT FROM h AND len(string_split(line, ';')) >= 19
),
x AS (
  SELECT f[2] AS dept_name, g[159] AS q1, g[160] AS q2, g[161] AS q3, g[162] AS q4,
         e[2] AS w1, e[3] AS w2, e[4] AS w3, e[5] AS w4, e[6] AS w5, e[17] AS w16, e[18] AS w17, e[19] AS w18,
         k,
         CASE WHEN regexp_full_match(trim(f[28 + 7 * (k - 1)]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
              THEN CAST(TRY_CAST(trim(f[28 + 7 * (k - 1)]) AS DECIMAL(20, 6)) * 1000000 AS HUGEINT) END AS u
  FROM v JOIN j ON f[1] = g[1] JOIN w ON f[1] = e[1], (VALUES (3), (5), (6), (7), (9), (10)) t(k)
  WHERE regexp_full_match(trim(f[1]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
    AND CAST(trunc(TRY_CAST(trim(f[1]) AS DECIMAL(38, 6))) AS BIGINT) IN (59, 75, 13, 69, 92, 93, 33, 62, 78, 77, 94, 44, 31, 91, 76)
),
m AS (
  SELECT dept_name, q1, q2, q3, q4, w1, w2, w3, w4, w5, w16, w17, w18, k,
         CASE WHEN count(u) > 0
              THEN CAST(sign(sum(u)) * ((2 * abs(sum(u)) + 10000 * count(u)) // (20000 * count(u))) AS DOUBLE) / 100 END AS share
  FROM x
  GROUP BY ALL
),
g AS (
  SELECT dept_name, q1, q2, q3, q4, w1, w2, w3, w4, w5, w16, w17, w18,
         max(share) FILTER (WHERE k = 3) AS cand_3, max(share) FILTER (WHERE k = 5) AS cand_5,
         max(share) FILTER (WHERE k = 6) AS cand_6, max(share) FILTER (WHERE k = 7) AS cand_7,
         max(share) FILTER (WHERE k = 9) AS cand_9, max(share) FILTER (WHERE k = 10) AS cand_10
  FROM m
  GROUP BY ALL
),
n AS (
  SELECT *,
    (CASE WHEN regexp_full_match(trim(q1), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(q1) AS DOUBLE) END
   + CASE WHEN regexp_full_match(trim(q2), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(q2) AS DOUBLE) END
   + CASE WHEN regexp_full_match(trim(q3), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(q3) AS DOUBLE) END
   + CASE WHEN regexp_full_match(trim(q4), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(q4) AS DOUBLE) END) / 4 AS mq
  FROM g
)
SELECT dept_name, cand_3, cand_5, cand_6, cand_7, cand_9, cand_10,
       CAST(round(CAST(CAST(mq AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS unemployment_rate,
       CASE WHEN regexp_full_match(trim(w1), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN round(TRY_CAST(trim(w1) AS DECIMAL(38, 20)), 2)::DOUBLE END AS wage_all,
       CASE WHEN regexp_full_match(trim(w2), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN round(TRY_CAST(trim(w2) AS DECIMAL(38, 20)), 2)::DOUBLE END AS wage_manager,
       CASE WHEN regexp_full_match(trim(w3), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN round(TRY_CAST(trim(w3) AS DECIMAL(38, 20)), 2)::DOUBLE END AS wage_intermediate,
       CASE WHEN regexp_full_match(trim(w4), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN round(TRY_CAST(trim(w4) AS DECIMAL(38, 20)), 2)::DOUBLE END AS wage_employee,
       CASE WHEN regexp_full_match(trim(w5), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN round(TRY_CAST(trim(w5) AS DECIMAL(38, 20)), 2)::DOUBLE END AS wage_manual,
       CASE WHEN regexp_full_match(trim(w16), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN round(TRY_CAST(trim(w16) AS DECIMAL(38, 20)), 2)::DOUBLE END AS wage_age_18_25,
       CASE WHEN regexp_full_match(trim(w17), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN round(TRY_CAST(trim(w17) AS DECIMAL(38, 20)), 2)::DOUBLE END AS wage_age_26_50,
       CASE WHEN regexp_full_match(trim(w18), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN round(TRY_CAST(trim(w18) AS DECIMAL(38, 20)), 2)::DOUBLE END AS wage_age_oldest
FROM n
ORDER BY unemployment_rate DESC NULLS LAST, dept_name
