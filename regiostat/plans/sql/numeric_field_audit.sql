-- Per numeric field: values, empty, not-a-number and decimal-comma counts.
WITH v AS (
  SELECT 'vote_lines' AS table_name, p AS field, string_split(line, ';')[p + 1] AS text
  FROM vote_lines, (SELECT unnest([7, 8, 9, 10, 11, 12, 13, 14, 15, 16, 17, 18, 19, 20, 25, 26, 27, 32, 33, 34, 39, 40, 41, 46, 47, 48, 53, 54, 55, 60, 61, 62, 67, 68, 69, 74, 75, 76, 81, 82, 83, 88, 89, 90, 95, 96, 97, 102, 103, 104]) AS p)
  WHERE line IS DISTINCT FROM (SELECT arg_min(line, source_file) FROM vote_lines WHERE line_no = 1)
    AND len(string_split(line, ';')) >= 105
  UNION ALL
  SELECT 'offence_lines' AS table_name, p AS field, string_split(line, ';')[p + 1] AS text
  FROM offence_lines, (SELECT unnest([5, 6, 8]) AS p)
  WHERE line IS DISTINCT FROM (SELECT arg_min(line, source_file) FROM offence_lines WHERE line_no = 1)
    AND len(string_split(line, ';')) >= 12
  UNION ALL
  SELECT 'jobless_lines' AS table_name, p AS field, string_split(line, ';')[p + 1] AS text
  FROM jobless_lines, (SELECT unnest([2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 15, 16, 17, 18, 19, 20, 21, 22, 23, 24, 25, 26, 27, 28, 29, 30, 31, 32, 33, 34, 35, 36, 37, 38, 39, 40, 41, 42, 43, 44, 45, 46, 47, 48, 49, 50, 51, 52, 53, 54, 55, 56, 57, 58, 59, 60, 61, 62, 63, 64, 65, 66, 67, 68, 69, 70, 71, 72, 73, 74, 75, 76, 77, 78, 79, 80, 81, 82, 83, 84, 85, 86, 87, 88, 89, 90, 91, 92, 93, 94, 95, 96, 97, 98, 99, 100, 101, 102, 103, 104, 105, 106, 107, 108, 109, 110, 111, 112, 113, 114, 115, 116, 117, 118, 119, 120, 121, 122, 123, 124, 125, 126, 127, 128, 129, 130, 131, 132, 133, 134, 135, 136, 137, 138, 139, 140, 141, 142, 143, 144, 145, 146, 147, 148, 149, 150, 151, 152, 153, 154, 155, 156, 157, 158, 159, 160, 161]) AS p)
  WHERE line IS DISTINCT FROM (SELECT arg_min(line, source_file) FROM jobless_lines WHERE line_no = 1)
    AND len(string_split(line, ';')) >= 162
  UNION ALL
  SELECT 'wage_lines' AS table_name, p AS field, string_split(line, ';')[p + 1] AS text
  FROM wage_lines, (SELECT unnest([1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 15, 16, 17, 18]) AS p)
  WHERE line IS DISTINCT FROM (SELECT arg_min(line, source_file) FROM wage_lines WHERE line_no = 1)
    AND len(string_split(line, ';')) >= 19
)
SELECT table_name, CAST(field AS INTEGER) AS field, count(*) AS values,
       count(*) FILTER (WHERE text = '') AS empty,
       count(*) FILTER (WHERE text <> '' AND NOT regexp_full_match(trim(text), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')) AS not_number,
       count(*) FILTER (WHERE regexp_full_match(text, '[+-]?[0-9]+,[0-9]+')) AS comma_decimal
FROM v GROUP BY 1, 2
