-- Distinct stations with at least one message per department.
SELECT dept_code, CAST(count(DISTINCT (dept_code, commune_code, station_code)) AS DOUBLE) AS stations_est
FROM station_reports GROUP BY 1
