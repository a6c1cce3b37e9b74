-- Messages without a count time or received more than six hours after it.
WITH msg AS (SELECT DISTINCT ON (report_id) * FROM station_reports ORDER BY report_id)
SELECT report_id, dept_code, commune_code, station_code, seq, status, received_at, counted_at,
       CAST(floor((epoch_us(received_at) - epoch_us(counted_at)) / 60000000) AS BIGINT) AS lateness_minutes
FROM msg WHERE (counted_at IS NULL OR epoch_us(received_at) - epoch_us(counted_at) > 21600000000)
