-- Versions of each station's result, by trying every message against all earlier ones.
WITH m AS (SELECT DISTINCT ON (report_id) * FROM station_reports WHERE len(votes) = 12),
cur AS (
  SELECT * FROM m WHERE NOT EXISTS (
    SELECT 1 FROM m AS o
    WHERE o.dept_code = m.dept_code AND o.commune_code = m.commune_code AND o.station_code = m.station_code
      AND o.received_at <= m.received_at
      AND (o.seq, o.received_at, o.report_id) > (m.seq, m.received_at, m.report_id))
),
seen AS (
  SELECT *, row(status, registered, voters, blank, invalid, expressed, votes) AS v,
         lag(row(status, registered, voters, blank, invalid, expressed, votes)) OVER w AS before,
         row_number() OVER w AS n
  FROM cur WINDOW w AS (PARTITION BY dept_code, commune_code, station_code ORDER BY received_at)
),
opened AS (SELECT * FROM seen WHERE n = 1 OR v IS DISTINCT FROM before)
SELECT dept_code, commune_code, station_code, CAST(row_number() OVER w AS INTEGER) AS version,
       received_at AS valid_from, lead(received_at) OVER w AS valid_to, report_id, seq, status, registered,
       voters, blank, invalid, expressed, votes
FROM opened WINDOW w AS (PARTITION BY dept_code, commune_code, station_code ORDER BY received_at)
