-- Department totals over each station's current valid message.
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
SELECT dept_code, count(*) AS stations,
       count(*) FILTER (WHERE status IN ('final', 'correction')) AS final_stations,
       CAST(sum(coalesce(registered, 0)) AS BIGINT) AS registered,
       CAST(sum(coalesce(voters, 0)) AS BIGINT) AS voters,
       [CAST(sum(coalesce(votes[1], 0)) AS BIGINT), CAST(sum(coalesce(votes[2], 0)) AS BIGINT), CAST(sum(coalesce(votes[3], 0)) AS BIGINT), CAST(sum(coalesce(votes[4], 0)) AS BIGINT), CAST(sum(coalesce(votes[5], 0)) AS BIGINT), CAST(sum(coalesce(votes[6], 0)) AS BIGINT), CAST(sum(coalesce(votes[7], 0)) AS BIGINT), CAST(sum(coalesce(votes[8], 0)) AS BIGINT), CAST(sum(coalesce(votes[9], 0)) AS BIGINT), CAST(sum(coalesce(votes[10], 0)) AS BIGINT), CAST(sum(coalesce(votes[11], 0)) AS BIGINT), CAST(sum(coalesce(votes[12], 0)) AS BIGINT)] AS votes
FROM cs GROUP BY 1
