-- Orders per shipper account and current status.
WITH firsts AS (
    SELECT order_id,
        min(CASE WHEN event_id = 2 THEN event_timestamp END) AS deleted,
        min(CASE WHEN event_id IN (6) THEN event_timestamp END) AS sort_scan,
        min(CASE WHEN event_id IN (8) THEN event_timestamp END) AS hub_arrival,
        min(CASE WHEN event_id = 10 AND event_note IS NOT NULL AND trim(event_note) <> '' THEN event_timestamp END) AS ofd,
        min(CASE WHEN event_id = 11 THEN event_timestamp END) AS delivered,
        min(CASE WHEN event_id = 12 THEN event_timestamp END) AS attempted,
        min(CASE WHEN event_id = 13 THEN event_timestamp END) AS delayed
    FROM order_events GROUP BY order_id
), s AS (
    SELECT o.customer_id, f.*, o.service_name,
           greatest(f.deleted, f.sort_scan, f.hub_arrival, f.ofd, f.attempted, f.delayed) AS latest
    FROM parcel_orders o LEFT JOIN firsts f ON f.order_id = o.id
)
SELECT customer_id,
    CASE
        WHEN delivered IS NOT NULL THEN 'Delivered'
        WHEN service_name = 'RTS' THEN 'Returned to Sender'
        WHEN latest IS NULL THEN 'Created'
        WHEN deleted = latest THEN 'Deleted'
        WHEN delayed = latest THEN 'Delayed'
        WHEN attempted = latest THEN 'Attempted'
        WHEN ofd = latest THEN 'Out for Delivery'
        ELSE 'Received'
    END AS status,
    count(*) AS orders
FROM s GROUP BY ALL
