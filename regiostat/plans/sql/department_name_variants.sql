-- Department codes written with several names across the result files and the lookup.
WITH vh AS (SELECT arg_min(line, source_file) AS h FROM vote_lines WHERE line_no = 1),
dh AS (SELECT arg_min(line, source_file) AS h FROM dept_lines WHERE line_no = 1),
v AS (
  SELECT f[1] AS dept_code, f[2] AS dept_name, count(*) AS vote_lines
  FROM (SELECT string_split(line, ';') AS f FROM vote_lines, vh
        WHERE line IS DISTINCT FROM h AND len(string_split(line, ';')) >= 105)
  GROUP BY 1, 2
),
l AS (
  SELECT DISTINCT f[3] AS dept_code, f[4] AS dept_name
  FROM (SELECT string_split(line, ';') AS f FROM dept_lines, dh
        WHERE line IS DISTINCT FROM h AND len(string_split(line, ';')) >= 4)
),
p AS (
  SELECT coalesce(v.dept_code, l.dept_code) AS dept_code, coalesce(v.dept_name, l.dept_name) AS dept_name,
         coalesce(v.vote_lines, 0) AS vote_lines, l.dept_code IS NOT NULL AS in_lookup
  FROM v FULL JOIN l ON v.dept_code = l.dept_code AND v.dept_name = l.dept_name
),
m AS (SELECT dept_code FROM p GROUP BY 1 HAVING count(*) >= 2)
SELECT p.dept_code, p.dept_name, p.vote_lines, p.in_lookup,
       EXISTS (SELECT 1 FROM l WHERE l.dept_code = p.dept_code
               AND lower(nfc_normalize(regexp_replace(l.dept_name, '^\s+|\s+$', '', 'g')))
                 = lower(nfc_normalize(regexp_replace(p.dept_name, '^\s+|\s+$', '', 'g')))) AS loose_match
FROM p WHERE p.dept_code IN (SELECT dept_code FROM m)
