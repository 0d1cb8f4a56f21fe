-- Cut-off time of day per order from its upper-cased (untrimmed) service name.
SELECT o.id AS order_id,
    CASE upper(o.service_name)
        WHEN 'SAME DAY' THEN '17:00:00'
        WHEN 'NEXT DAY' THEN '12:00:00'
        WHEN 'SCHEDULED 10AM' THEN '10:00:00'
        WHEN 'SCHEDULED 12PM' THEN '12:00:00'
        WHEN 'STAT RUSH' THEN '14:00:00'
        ELSE '23:59:59' END AS due_time
FROM parcel_orders o LEFT JOIN shipper_accounts a ON a.id = o.customer_id
