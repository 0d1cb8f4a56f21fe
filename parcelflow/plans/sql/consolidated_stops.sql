-- Consolidation-account parcels numbered per address and day; the third and later are discounted.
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
), detail AS (
    SELECT * FROM base
    WHERE (account_number IS NULL OR account_number NOT IN ('INT001', 'PTN220', 'LHX900', 'MON055', 'PKP001'))
      AND (service_name IS NULL OR upper(trim(service_name)) NOT IN ('PICKUP ONLY', 'RTS', 'RETURN TO SENDER'))
), n AS (
    SELECT id, order_id, address, delivery_date,
        CASE WHEN account_number = 'CNS777' AND address IS NOT NULL
                 THEN row_number() OVER (PARTITION BY account_number = 'CNS777' AND address IS NOT NULL, address, delivery_date
                                         ORDER BY delivery_time, order_id, id)
             WHEN account_number = 'CNS777' THEN 1
             ELSE 0 END AS consolidation_count
    FROM detail
)
SELECT id, order_id, address, delivery_date, CAST(consolidation_count AS INTEGER) AS consolidation_count,
       CAST(CASE WHEN consolidation_count > 2 THEN 1 ELSE 0 END AS INTEGER) AS discounted_stops
FROM n
