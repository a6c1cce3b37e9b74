-- Seconds from count to arrival of final reports per department.
WITH msg AS (SELECT DISTINCT ON (report_id) * FROM station_reports ORDER BY report_id),
l AS (
  SELECT dept_code, (epoch_us(received_at) - epoch_us(counted_at)) / 1000000.0 AS latency
  FROM msg WHERE status = 'final' AND counted_at IS NOT NULL
)
SELECT dept_code, count(*) AS messages, CAST(median(latency) AS DOUBLE) AS median_seconds,
       CAST(max(latency) AS DOUBLE) AS max_seconds, count(*) FILTER (WHERE latency > 21600) AS late_messages
FROM l GROUP BY 1
