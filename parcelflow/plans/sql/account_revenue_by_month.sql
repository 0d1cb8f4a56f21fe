-- Charged fees of billable orders per account and Pacific month.
WITH classes AS (
    WITH charged AS (
        SELECT order_id, txt FROM (
            SELECT order_id, regexp_replace(amount, '^\s+|\s+$', '', 'g') AS txt,
                   row_number() OVER (PARTITION BY order_id ORDER BY created_at DESC, id DESC) AS rn
            FROM order_fees WHERE name = 'AmountCharged') WHERE rn = 1
    ), b AS (
        SELECT o.id AS order_id, a.account_number AS acct,
               coalesce(CASE WHEN regexp_full_match(c.txt, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(c.txt AS DOUBLE) END, 0) AS revenue
        FROM parcel_orders o
        LEFT JOIN shipper_accounts a ON a.id = o.customer_id
        LEFT JOIN charged c ON c.order_id = o.id
    )
    SELECT order_id,
        CAST(CASE WHEN acct = 'INT001' THEN -1
                  WHEN acct IN ('PTN220', 'ZS0000') THEN -2
                  WHEN acct IN ('LHX900', 'MON055') THEN 0
                  WHEN revenue < 1 THEN 0 ELSE 1 END AS INTEGER) AS package_financial,
        CAST(CASE WHEN acct = 'INT001' THEN -1
                  WHEN acct IN ('PTN220', 'ZS0000') THEN -2
                  WHEN acct IN ('LHX900', 'MON055') THEN 0
                  WHEN revenue < 1 AND (acct IS NULL OR acct NOT IN ('PKP001', 'SIG410')) THEN 0 ELSE 1 END AS INTEGER)
            AS package_operational
    FROM b
), fees AS (
    WITH v AS (
        SELECT order_id, name, regexp_replace(amount, '^\s+|\s+$', '', 'g') AS txt,
               row_number() OVER (PARTITION BY order_id, name ORDER BY created_at DESC, id DESC) AS rn
        FROM order_fees
        WHERE name IN ('AmountCharged', 'Service', 'Fuel', 'Reattempt')
    ), p AS (
        SELECT order_id, name,
               CASE WHEN regexp_full_match(txt, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(txt AS DOUBLE) END AS val
        FROM v WHERE rn = 1
    )
    SELECT order_id,
        max(CASE WHEN name = 'AmountCharged' THEN val END) AS amount_charged,
        max(CASE WHEN name = 'Service' THEN val END) AS service_fee,
        max(CASE WHEN name = 'Fuel' THEN val END) AS fuel_fee,
        max(CASE WHEN name = 'Reattempt' THEN val END) AS reattempt_fee
    FROM p GROUP BY order_id
)
SELECT o.customer_id,
       CAST(date_trunc('month', timezone('America/Los_Angeles', timezone('UTC', o.order_date))) AS DATE) AS month,
       any_value(a.account_number) AS account_number, any_value(a.customer_name) AS customer_name,
       count(*) AS orders, count(*) FILTER (WHERE c.package_financial = 1) AS billable_orders,
       coalesce(sum(f.amount_charged) FILTER (WHERE c.package_financial = 1), 0) AS amount_charged,
       coalesce(sum(f.service_fee) FILTER (WHERE c.package_financial = 1), 0) AS service_fee,
       coalesce(sum(f.fuel_fee) FILTER (WHERE c.package_financial = 1), 0) AS fuel_fee
FROM parcel_orders o
LEFT JOIN shipper_accounts a ON a.id = o.customer_id
LEFT JOIN classes c ON c.order_id = o.id
LEFT JOIN fees f ON f.order_id = o.id
GROUP BY 1, 2
