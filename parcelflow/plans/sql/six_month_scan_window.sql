-- Scans on or after the newest scan date minus six calendar months.
SELECT * FROM pods
WHERE pod_datetime >= CAST((SELECT CAST(max(pod_datetime) AS DATE) FROM pods) - INTERVAL 6 MONTH AS TIMESTAMP)
