-- Scans of in-scope directory employees with their name, department and driver code.
WITH snap AS (
    SELECT coalesce(
        min(CASE WHEN report_id > (SELECT max(date) FROM driver_hours) + INTERVAL 5 DAY THEN report_id END),
        max(report_id)) AS rid
    FROM employee_directory
), people AS (
    SELECT * FROM (
        SELECT upper(regexp_replace(scan_name, '\s+', '', 'g')) AS k, *,
               row_number() OVER (PARTITION BY upper(regexp_replace(scan_name, '\s+', '', 'g'))
                   ORDER BY department_no NULLS LAST, location NULLS LAST, last_name NULLS LAST, first_name NULLS LAST) AS rn
        FROM employee_directory, snap
        WHERE report_id = snap.rid AND department_no IN ('10', '20', '55') AND scan_name IS NOT NULL)
    WHERE rn = 1
)
SELECT p.id, upper(trim(pe.last_name)) || ', ' || upper(trim(pe.first_name)) AS driver_name,
       pe.department_no, pe.location AS driver_code
FROM pods p JOIN people pe ON pe.k = upper(regexp_replace(p.assignee_name, '\s+', '', 'g'))
