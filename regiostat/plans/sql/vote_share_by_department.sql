-- Unweighted mean percent-of-expressed per candidate and department name,
-- exact decimal mean rounded half away from zero to 2 decimals.
WITH hdr AS (SELECT arg_min(line, source_file) AS h FROM vote_lines WHERE line_no = 1),
d AS (
  SELECT string_split(line, ';') AS f
  FROM vote_lines, hdr
  WHERE line IS DISTINCT FROM h AND len(string_split(line, ';')) >= 105
),
v AS (
  SELECT f[2] AS dept_name, k,
         CASE WHEN regexp_full_match(trim(f[28 + 7 * (k - 1)]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
              THEN CAST(TRY_CAST(trim(f[28 + 7 * (k - 1)]) AS DECIMAL(20, 6)) * 1000000 AS HUGEINT) END AS u
  FROM d, range(1, 13) t(k)
),
m AS (
  SELECT dept_name, k, sum(u) AS s, count(u) AS n FROM v GROUP BY dept_name, k
),
r AS (
  SELECT dept_name, k,
         CASE WHEN n > 0 THEN CAST(sign(s) * ((2 * abs(s) + 10000 * n) // (20000 * n)) AS DOUBLE) / 100 END AS share
  FROM m
)
SELECT dept_name,
       max(share) FILTER (WHERE k = 1) AS cand_1, max(share) FILTER (WHERE k = 2) AS cand_2,
       max(share) FILTER (WHERE k = 3) AS cand_3, max(share) FILTER (WHERE k = 4) AS cand_4,
       max(share) FILTER (WHERE k = 5) AS cand_5, max(share) FILTER (WHERE k = 6) AS cand_6,
       max(share) FILTER (WHERE k = 7) AS cand_7, max(share) FILTER (WHERE k = 8) AS cand_8,
       max(share) FILTER (WHERE k = 9) AS cand_9, max(share) FILTER (WHERE k = 10) AS cand_10,
       max(share) FILTER (WHERE k = 11) AS cand_11, max(share) FILTER (WHERE k = 12) AS cand_12
FROM r
GROUP BY dept_name
ORDER BY dept_name
