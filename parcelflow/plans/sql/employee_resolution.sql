-- Timecard lines with their directory record of the latest period's snapshot.
WITH snap AS (
    SELECT coalesce(
        min(CASE WHEN report_id > (SELECT max(date) FROM driver_hours) + INTERVAL 5 DAY THEN report_id END),
        max(report_id)) AS rid
    FROM employee_directory
), people AS (
    SELECT * FROM (
        SELECT upper(trim(last_name)) || ', ' || upper(trim(first_name)) AS k, *,
               row_number() OVER (PARTITION BY upper(trim(last_name)) || ', ' || upper(trim(first_name))
                   ORDER BY department_no NULLS LAST, location NULLS LAST, last_name NULLS LAST, first_name NULLS LAST) AS rn
        FROM employee_directory, snap WHERE report_id = snap.rid)
    WHERE rn = 1
)
SELECT h.report_id, upper(trim(h.last_name)) || ', ' || upper(trim(h.first_name)) AS final_name, h.date, h.clock_in,
       pe.department_no, pe.job_title, pe.employee_status, pe.location, pe.pay_rate_1,
       CASE WHEN coalesce(pe.pay_rate_7, 0) = 0 THEN pe.pay_rate_1 ELSE pe.pay_rate_7 END AS base_rate
FROM driver_hours h LEFT JOIN people pe ON pe.k = upper(trim(h.last_name)) || ', ' || upper(trim(h.first_name))
