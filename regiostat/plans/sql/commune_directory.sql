-- Every commune code that results, offences or the message feed know.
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
c21 AS (
  SELECT commune AS commune_code, CAST(coalesce(sum(count), 0) AS BIGINT) AS offences,
         CAST(max(population) AS BIGINT) AS population, any_value(dept) AS dept
  FROM ox WHERE year = 21 GROUP BY commune
),
r AS (
  SELECT trim(dept_code || commune_code) AS commune_code, min(commune_name) AS commune_name,
         list_sort(list(DISTINCT constituency)) AS constituencies
  FROM st GROUP BY 1
),
o AS (SELECT commune AS commune_code, max(population) AS population FROM ox GROUP BY 1),
f AS (SELECT DISTINCT trim(commune_code) AS commune_code FROM station_reports),
a AS (SELECT commune_code FROM r UNION SELECT commune_code FROM o UNION SELECT commune_code FROM f)
SELECT a.commune_code,
       CASE WHEN a.commune_code LIKE '97%' THEN substr(a.commune_code, 1, 3) ELSE substr(a.commune_code, 1, 2) END AS dept_code,
       commune_name, coalesce(constituencies, []) AS constituencies, population,
       r.commune_code IS NOT NULL AS in_results, o.commune_code IS NOT NULL AS in_offences,
       f.commune_code IS NOT NULL AS in_feed
FROM a LEFT JOIN r USING (commune_code) LEFT JOIN o USING (commune_code) LEFT JOIN f USING (commune_code)
