-- Stop flag per countable delivery scan and delivery job: previous scan at the same place within 20 minutes.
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
), w AS (
    SELECT *, CASE WHEN driver IS NULL OR customer_id IS NULL OR address IS NULL THEN NULL
                   ELSE lag(delivery_time) OVER (PARTITION BY driver, customer_id, address
                                                 ORDER BY delivery_time, order_id, id) END AS prev_t
    FROM base
)
SELECT id, order_id, driver, customer_id, address, delivery_time,
    CAST(CASE WHEN account_number = 'STT123' THEN 1
              WHEN upper(trim(service_name)) = 'STEM' OR account_number = 'ZS0000' THEN 0
              WHEN prev_t IS NOT NULL AND delivery_time - prev_t <= INTERVAL 20 MINUTE THEN 0
              ELSE 1 END AS INTEGER) AS stop_count
FROM w
