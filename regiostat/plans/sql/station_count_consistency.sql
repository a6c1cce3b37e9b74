-- Station lines whose counts contradict each other, with the failed rules in order.
WITH vh AS (SELECT arg_min(line, source_file) AS h FROM vote_lines WHERE line_no = 1),
d AS (
  SELECT source_file, line_no, line, string_split(line, ';') AS f FROM vote_lines, vh
  WHERE line IS DISTINCT FROM h AND len(string_split(line, ';')) >= 105
),
c AS (
  SELECT source_file, line_no, f[1] AS dept_code, f[5] AS commune_code, f[7] AS station_code,
         list_filter([
           CASE WHEN coalesce(CASE WHEN regexp_full_match(trim(f[8]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[8]) AS INTEGER) END = CASE WHEN regexp_full_match(trim(f[9]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[9]) AS INTEGER) END + CASE WHEN regexp_full_match(trim(f[11]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[11]) AS INTEGER) END, false) THEN NULL ELSE 'abstentions' END,
           CASE WHEN coalesce(CASE WHEN regexp_full_match(trim(f[11]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[11]) AS INTEGER) END = CASE WHEN regexp_full_match(trim(f[13]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[13]) AS INTEGER) END + CASE WHEN regexp_full_match(trim(f[16]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[16]) AS INTEGER) END + CASE WHEN regexp_full_match(trim(f[19]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[19]) AS INTEGER) END, false) THEN NULL ELSE 'ballots' END,
           CASE WHEN coalesce(CASE WHEN regexp_full_match(trim(f[26]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[26]) AS BIGINT) END + CASE WHEN regexp_full_match(trim(f[33]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[33]) AS BIGINT) END + CASE WHEN regexp_full_match(trim(f[40]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[40]) AS BIGINT) END + CASE WHEN regexp_full_match(trim(f[47]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[47]) AS BIGINT) END + CASE WHEN regexp_full_match(trim(f[54]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[54]) AS BIGINT) END + CASE WHEN regexp_full_match(trim(f[61]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[61]) AS BIGINT) END + CASE WHEN regexp_full_match(trim(f[68]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[68]) AS BIGINT) END + CASE WHEN regexp_full_match(trim(f[75]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[75]) AS BIGINT) END + CASE WHEN regexp_full_match(trim(f[82]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[82]) AS BIGINT) END + CASE WHEN regexp_full_match(trim(f[89]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[89]) AS BIGINT) END + CASE WHEN regexp_full_match(trim(f[96]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[96]) AS BIGINT) END + CASE WHEN regexp_full_match(trim(f[103]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[103]) AS BIGINT) END = CASE WHEN regexp_full_match(trim(f[19]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[19]) AS INTEGER) END, false) THEN NULL ELSE 'votes_sum' END,
           CASE WHEN coalesce(CASE WHEN regexp_full_match(trim(f[11]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[11]) AS INTEGER) END <= CASE WHEN regexp_full_match(trim(f[8]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[8]) AS INTEGER) END, false) THEN NULL ELSE 'voters_le_registered' END
         ], lambda x: x IS NOT NULL) AS failed
  FROM d
)
SELECT * FROM c WHERE len(failed) > 0
