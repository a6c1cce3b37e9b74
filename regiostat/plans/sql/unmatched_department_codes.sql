-- Department codes missing from the lookup, and lookup codes unused by result lines.
WITH lk AS (SELECT string_split(line, ';')[3] AS code, count(*) AS lines FROM dept_lines
  WHERE line IS DISTINCT FROM (SELECT arg_min(line, source_file) FROM dept_lines WHERE line_no = 1)
    AND len(string_split(line, ';')) >= 4
  GROUP BY 1),
vc AS (SELECT string_split(line, ';')[1] AS code, count(*) AS lines FROM vote_lines
  WHERE line IS DISTINCT FROM (SELECT arg_min(line, source_file) FROM vote_lines WHERE line_no = 1)
    AND len(string_split(line, ';')) >= 105
  GROUP BY 1),
jc AS (SELECT string_split(line, ';')[1] AS code, count(*) AS lines FROM jobless_lines
  WHERE line IS DISTINCT FROM (SELECT arg_min(line, source_file) FROM jobless_lines WHERE line_no = 1)
    AND len(string_split(line, ';')) >= 162
  GROUP BY 1),
wc AS (SELECT string_split(line, ';')[1] AS code, count(*) AS lines FROM wage_lines
  WHERE line IS DISTINCT FROM (SELECT arg_min(line, source_file) FROM wage_lines WHERE line_no = 1)
    AND len(string_split(line, ';')) >= 19
  GROUP BY 1)
SELECT 'vote_lines' AS source, code, lines, CASE WHEN length(code) = 1 THEN '0' || code ELSE code END IN (SELECT code FROM lk) AS padded_match
FROM vc WHERE code NOT IN (SELECT code FROM lk)
UNION ALL
SELECT 'jobless_lines', code, lines, CASE WHEN length(code) = 1 THEN '0' || code ELSE code END IN (SELECT code FROM lk) FROM jc WHERE code NOT IN (SELECT code FROM lk)
UNION ALL
SELECT 'wage_lines', code, lines, CASE WHEN length(code) = 1 THEN '0' || code ELSE code END IN (SELECT code FROM lk) FROM wc WHERE code NOT IN (SELECT code FROM lk)
UNION ALL
SELECT 'dept_lines', code, lines, CASE WHEN length(code) = 1 THEN '0' || code ELSE code END IN (SELECT code FROM vc) FROM lk WHERE code NOT IN (SELECT code FROM vc)
