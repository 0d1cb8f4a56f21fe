-- Countable scans without a payable driver in the directory snapshot of their pay week.
WITH p AS (
    SELECT id, order_number, assignee_name, event, timezone('America/Los_Angeles', timezone('UTC', pod_datetime)) AS delivery_time
    FROM pods WHERE event IN ('Delivered', 'Attempt')
), first_delivery AS (
    SELECT order_number, min(id) AS id, min(delivery_time) AS at FROM p WHERE event = 'Delivered' GROUP BY 1
), attempts AS (
    SELECT order_number, min(id) AS id, min(delivery_time) AS at FROM p
    WHERE event = 'Attempt' AND assignee_name IS NOT NULL GROUP BY order_number, assignee_name, CAST(delivery_time AS DATE)
), counted AS (
    SELECT upper(regexp_replace(assignee_name, '\s+', '', 'g')) AS name, order_number, delivery_time,
           CAST(delivery_time AS DATE) + CAST(6 - dayofweek(delivery_time) AS INTEGER) AS week_ending
    FROM p WHERE id IN (SELECT id FROM first_delivery
                        UNION ALL SELECT a.id FROM attempts a LEFT JOIN first_delivery f USING (order_number) WHERE f.at IS NULL OR a.at < f.at)
), weeks AS (
    SELECT week_ending, coalesce((SELECT min(report_id) FROM employee_directory WHERE report_id > week_ending + 5),
                                 (SELECT max(report_id) FROM employee_directory)) AS snapshot
    FROM (SELECT DISTINCT week_ending FROM counted)
), people AS (
    SELECT report_id AS snapshot, upper(regexp_replace(scan_name, '\s+', '', 'g')) AS name,
           coalesce(bool_or(department_no IN ('10', '20', '55')), false) AS payable
    FROM employee_directory WHERE scan_name IS NOT NULL GROUP BY 1, 2
), reasons AS (
    SELECT c.*, CASE WHEN c.name IS NULL THEN 'no name' WHEN p.name IS NULL THEN 'unknown name' WHEN NOT payable THEN 'other department' END AS reason
    FROM counted c JOIN weeks w USING (week_ending) LEFT JOIN people p ON p.snapshot = w.snapshot AND p.name = c.name
)
SELECT name, week_ending, reason, count(*) AS scans, count(DISTINCT order_number) AS orders, min(delivery_time) AS first_scan, max(delivery_time) AS last_scan
FROM reasons WHERE reason IS NOT NULL GROUP BY 1, 2, 3
