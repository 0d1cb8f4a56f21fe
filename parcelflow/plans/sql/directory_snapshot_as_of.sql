-- Directory rows of the snapshot applying to the latest pay period (five-day lag).
WITH snap AS (
    SELECT coalesce(
        min(CASE WHEN report_id > (SELECT max(date) FROM driver_hours) + INTERVAL 5 DAY THEN report_id END),
        max(report_id)) AS rid
    FROM employee_directory
)
SELECT d.* FROM employee_directory d, snap WHERE d.report_id = snap.rid
