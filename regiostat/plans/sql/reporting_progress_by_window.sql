-- Messages, final messages and stations per 15-minute window of count time, late ones left out.
WITH msg AS (SELECT DISTINCT ON (report_id) * FROM station_reports ORDER BY report_id),
k AS (SELECT * FROM msg WHERE NOT (counted_at IS NULL OR epoch_us(received_at) - epoch_us(counted_at) > 21600000000))
SELECT time_bucket(INTERVAL 15 MINUTES, counted_at) AS window_start, count(*) AS messages,
       count(*) FILTER (WHERE status = 'final') AS final_messages,
       count(DISTINCT (dept_code, commune_code, station_code)) AS stations
FROM k GROUP BY 1
