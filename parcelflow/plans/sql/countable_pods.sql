-- Countable scans: lowest-id delivery per order number, and the lowest-id attempt per
-- (order number, assignee, Pacific date) when that group's earliest scan precedes the first delivery.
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
)
SELECT p2.* FROM p2 WHERE id IN (SELECT id FROM kept)
