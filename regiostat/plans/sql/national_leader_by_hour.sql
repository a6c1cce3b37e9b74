-- For each hour, national totals over each station's current message received before it (brute force).
WITH msg AS (SELECT DISTINCT ON (report_id) * FROM station_reports ORDER BY report_id),
v AS (SELECT * FROM msg WHERE len(votes) = 12),
hs AS (
  SELECT unnest(generate_series(date_trunc('hour', min(received_at)),
                                date_trunc('hour', max(received_at)) + INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS hour
  FROM msg
),
c AS (
  SELECT hour, dept_code, commune_code, station_code, arg_max(votes, (seq, received_at, report_id)) AS votes
  FROM hs JOIN v ON v.received_at < hs.hour GROUP BY ALL
),
t AS (
  SELECT hs.hour, count(c.votes) AS stations,
         [CAST(coalesce(sum(coalesce(c.votes[1], 0)), 0) AS BIGINT), CAST(coalesce(sum(coalesce(c.votes[2], 0)), 0) AS BIGINT), CAST(coalesce(sum(coalesce(c.votes[3], 0)), 0) AS BIGINT), CAST(coalesce(sum(coalesce(c.votes[4], 0)), 0) AS BIGINT), CAST(coalesce(sum(coalesce(c.votes[5], 0)), 0) AS BIGINT), CAST(coalesce(sum(coalesce(c.votes[6], 0)), 0) AS BIGINT), CAST(coalesce(sum(coalesce(c.votes[7], 0)), 0) AS BIGINT), CAST(coalesce(sum(coalesce(c.votes[8], 0)), 0) AS BIGINT), CAST(coalesce(sum(coalesce(c.votes[9], 0)), 0) AS BIGINT), CAST(coalesce(sum(coalesce(c.votes[10], 0)), 0) AS BIGINT), CAST(coalesce(sum(coalesce(c.votes[11], 0)), 0) AS BIGINT), CAST(coalesce(sum(coalesce(c.votes[12], 0)), 0) AS BIGINT)] AS votes
  FROM hs LEFT JOIN c ON hs.hour = c.hour GROUP BY hs.hour
)
SELECT hour, stations, votes,
       CAST(CASE WHEN list_max(votes) > 0 THEN list_position(votes, list_max(votes)) END AS INTEGER) AS leader_panel,
       CASE WHEN list_max(votes) > 0 THEN list_max(votes) END AS leader_votes
FROM t
