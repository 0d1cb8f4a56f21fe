-- Newest version of each charged fee per order, amount text parsed when it is a plain decimal number.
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
