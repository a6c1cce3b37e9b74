-- Each station's current valid message: highest seq, then latest arrival, then highest id.
WITH cur AS (
  SELECT dept_code, commune_code, station_code,
         arg_max({'report_id': report_id, 'received_at': received_at, 'seq': seq, 'status': status,
                  'registered': registered, 'voters': voters, 'blank': blank, 'invalid': invalid,
                  'expressed': expressed, 'votes': votes}, (seq, received_at, report_id)) AS c
  FROM station_reports WHERE len(votes) = 12
  GROUP BY 1, 2, 3
),
cs AS (
  SELECT dept_code, commune_code, station_code, c.report_id AS report_id, c.received_at AS received_at,
         c.seq AS seq, c.status AS status, c.registered AS registered, c.voters AS voters, c.blank AS blank,
         c.invalid AS invalid, c.expressed AS expressed, c.votes AS votes
  FROM cur
)
SELECT * FROM cs
