-- Billing class per order from its account code and newest charged amount (NULL counted as 0).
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
