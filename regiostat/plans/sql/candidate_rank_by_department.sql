-- Rank of every candidate per department and the department's part of its national vote.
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
)
SELECT dept_code, CAST(panel AS INTEGER) AS panel, votes,
       CAST(rank() OVER (PARTITION BY dept_code ORDER BY votes DESC) AS INTEGER) AS rank,
       CASE WHEN (sum(votes) OVER (PARTITION BY panel)) <> 0 THEN CAST(round(CAST(CAST((100.0 * (votes) / (sum(votes) OVER (PARTITION BY panel))) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) END AS part_of_national
FROM dv
