-- First half-hour gap between consecutive attributed countable scans per driver-day, and scans inside punched lunches.
WITH p AS (
    SELECT id, order_id, order_number, assignee_name, pod_datetime, event,
           timezone('America/Los_Angeles', timezone('UTC', pod_datetime)) AS delivery_time
    FROM pods WHERE event IN ('Delivered', 'Attempt')
), p2 AS (SELECT *, CAST(delivery_time AS DATE) AS delivery_date FROM p),
deliv AS (
    SELECT order_number, min(id) AS min_id, min(delivery_time) AS first_t FROM p2 WHERE event = 'Delivered' GROUP BY 1
), att AS (
    SELECT order_number, assignee_name, delivery_date, min(id) AS min_id, min(delivery_time) AS first_t
    FROM p2 WHERE event = 'Attempt' AND assignee_name IS NOT NULL GROUP BY 1, 2, 3
), kept AS (
    SELECT min_id AS id FROM deliv
    UNION ALL
    SELECT a.min_id FROM att a LEFT JOIN deliv d USING (order_number) WHERE d.first_t IS NULL OR a.first_t < d.first_t
), countable AS (SELECT p2.* FROM p2 WHERE id IN (SELECT id FROM kept)),
base AS (
    SELECT c.id, c.order_id, c.delivery_time, c.delivery_date, o.customer_id, o.service_name, a.account_number,
           upper(regexp_replace(c.assignee_name, '\s+', '', 'g')) AS driver,
           upper(regexp_replace(j.address_one, '\s+', '', 'g')) || upper(regexp_replace(j.zip, '\s+', '', 'g')) AS address
    FROM countable c
    JOIN parcel_orders o ON o.id = c.order_id
    LEFT JOIN shipper_accounts a ON a.id = o.customer_id
    JOIN order_jobs j ON j.order_id = c.order_id AND j.job_type = 'D'
), snap AS (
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
), s AS (
    SELECT upper(trim(pe.last_name)) || ', ' || upper(trim(pe.first_name)) AS final_name,
           c.delivery_date AS date, c.delivery_time
    FROM countable c JOIN people pe ON pe.k = upper(regexp_replace(c.assignee_name, '\s+', '', 'g'))
), g AS (
    SELECT final_name, date, delivery_time AS b,
           lead(delivery_time) OVER (PARTITION BY final_name, date ORDER BY delivery_time) AS a
    FROM s
), firstgap AS (
    SELECT final_name, date, min(b) AS b FROM g
    WHERE a IS NOT NULL AND epoch_us(a) - epoch_us(b) >= 0.5 * 3.6e9 GROUP BY 1, 2
), gap AS (
    SELECT f.final_name, f.date, f.b, min(g.a) AS a FROM firstgap f
    JOIN g ON g.final_name = f.final_name AND g.date = f.date AND g.b = f.b GROUP BY 1, 2, 3
), lw AS (
    SELECT DISTINCT upper(trim(last_name)) || ', ' || upper(trim(first_name)) AS final_name, date, lunch_start, lunch_end
    FROM driver_hours WHERE lunch_start IS NOT NULL AND lunch_end IS NOT NULL
), lc AS (
    SELECT s.final_name, s.date, count(*) AS n FROM s JOIN lw ON lw.final_name = s.final_name AND lw.date = s.date
    WHERE date_trunc('minute', s.delivery_time) > lw.lunch_start AND date_trunc('minute', s.delivery_time) < lw.lunch_end
    GROUP BY 1, 2
)
SELECT gap.final_name, gap.date, gap.b AS first_pod_before_break, gap.a AS first_pod_after_break,
       (epoch_us(gap.a) - epoch_us(gap.b)) / 3.6e9 AS break_diff, lc.n AS lunch_pod_count
FROM gap LEFT JOIN lc ON lc.final_name = gap.final_name AND lc.date = gap.date
