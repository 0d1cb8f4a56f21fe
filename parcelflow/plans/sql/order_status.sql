-- Current status per order from the first time of each milestone type (correlated subqueries).
WITH t AS (
    SELECT o.id AS order_id, o.service_name,
        (SELECT min(e.event_timestamp) FROM order_events e WHERE e.order_id = o.id AND e.event_id = 2) AS deleted,
        (SELECT min(e.event_timestamp) FROM order_events e WHERE e.order_id = o.id AND e.event_id = 6) AS sort_scan,
        (SELECT min(e.event_timestamp) FROM order_events e WHERE e.order_id = o.id AND e.event_id = 8) AS hub_arrival,
        (SELECT min(e.event_timestamp) FROM order_events e WHERE e.order_id = o.id AND e.event_id = 10
             AND e.event_note IS NOT NULL AND trim(e.event_note) <> '') AS out_for_delivery,
        (SELECT min(e.event_timestamp) FROM order_events e WHERE e.order_id = o.id AND e.event_id = 11) AS delivered,
        (SELECT min(e.event_timestamp) FROM order_events e WHERE e.order_id = o.id AND e.event_id = 12) AS attempted,
        (SELECT min(e.event_timestamp) FROM order_events e WHERE e.order_id = o.id AND e.event_id = 13) AS delayed
    FROM parcel_orders o
), g AS (
    SELECT *, greatest(deleted, sort_scan, hub_arrival, out_for_delivery, attempted, delayed) AS latest FROM t
)
SELECT order_id,
    CASE
        WHEN delivered IS NOT NULL THEN 'Delivered'
        WHEN service_name = 'RTS' THEN 'Returned to Sender'
        WHEN latest IS NULL THEN 'Created'
        WHEN deleted = latest THEN 'Deleted'
        WHEN delayed = latest THEN 'Delayed'
        WHEN attempted = latest THEN 'Attempted'
        WHEN out_for_delivery = latest THEN 'Out for Delivery'
        ELSE 'Received'
    END AS status
FROM g
