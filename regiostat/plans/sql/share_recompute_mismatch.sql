-- Published percentages that disagree with the percentage recomputed from votes.
WITH vh AS (SELECT arg_min(line, source_file) AS h FROM vote_lines WHERE line_no = 1),
d AS (
  SELECT source_file, line_no, line, string_split(line, ';') AS f FROM vote_lines, vh
  WHERE line IS DISTINCT FROM h AND len(string_split(line, ';')) >= 105
),
e AS (SELECT *, CASE WHEN regexp_full_match(trim(f[19]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[19]) AS INTEGER) END AS ex FROM d),
p AS (
  SELECT source_file, line_no, CAST(k AS INTEGER) AS panel,
         CASE WHEN regexp_full_match(trim(f[28 + 7 * (k - 1)]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(f[28 + 7 * (k - 1)]) AS DOUBLE) END AS published,
         CASE WHEN (ex) <> 0 THEN CAST(round(CAST(CAST((100.0 * (CASE WHEN regexp_full_match(trim(f[26 + 7 * (k - 1)]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[26 + 7 * (k - 1)]) AS INTEGER) END) / (ex)) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) END AS recomputed
  FROM e, range(1, 13) t(k)
  WHERE ex > 0
)
SELECT * FROM p WHERE published IS NULL OR recomputed IS NULL OR published <> recomputed
