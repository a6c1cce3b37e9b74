-- One row per distinct report content: the earliest delivery, then the lowest id.
WITH g AS (
  SELECT counted_at, dept_code, commune_code, station_code, seq, status, registered, voters, blank, invalid, expressed, votes, comment, min((received_at, report_id)) AS f
  FROM station_reports GROUP BY ALL
)
SELECT f[2] AS report_id, f[1] AS received_at, counted_at, dept_code, commune_code, station_code, seq, status, registered, voters, blank, invalid, expressed, votes, comment FROM g
