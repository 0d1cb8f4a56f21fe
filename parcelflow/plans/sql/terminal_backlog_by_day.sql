-- Every order's status at every midnight, counted where it is open.
WITH t AS (
    SELECT o.id AS order_id, o.service_name, o.order_date, CAST(o.due_date AS DATE) AS due_day,
        (SELECT min(e.event_timestamp) FROM order_events e WHERE e.order_id = o.id AND e.event_id = 2) AS deleted,
        (SELECT min(e.event_timestamp) FROM order_events e WHERE e.order_id = o.id AND e.event_id = 6) AS sort_scan,
        (SELECT min(e.event_timestamp) FROM order_events e WHERE e.order_id = o.id AND e.event_id = 8) AS hub_arrival,
        (SELECT min(e.event_timestamp) FROM order_events e WHERE e.order_id = o.id AND e.event_id = 10
             AND e.event_note IS NOT NULL AND trim(e.event_note) <> '') AS out_for_delivery,
        (SELECT min(e.event_timestamp) FROM order_events e WHERE e.order_id = o.id AND e.event_id = 11) AS delivered,
        (SELECT min(e.event_timestamp) FROM order_events e WHERE e.order_id = o.id AND e.event_id = 12) AS attempted,
        (SELECT min(e.event_timestamp) FROM order_events e WHERE e.order_id = o.id AND e.event_id = 13) AS delayed
    FROM parcel_orders o
), days AS (
    SELECT CAST(d AS DATE) AS day, timezone('UTC', timezone('America/Los_Angeles', d + INTERVAL 1 DAY)) AS midnight
    FROM generate_series(TIMESTAMP '2026-01-05', TIMESTAMP '2026-07-05', INTERVAL 1 DAY) AS s(d)
), m AS (
    SELECT order_id, service_name, due_day, day,
           CASE WHEN deleted < midnight THEN deleted END AS deleted, CASE WHEN sort_scan < midnight THEN sort_scan END AS sort_scan, CASE WHEN hub_arrival < midnight THEN hub_arrival END AS hub_arrival, CASE WHEN out_for_delivery < midnight THEN out_for_delivery END AS out_for_delivery, CASE WHEN delivered < midnight THEN delivered END AS delivered, CASE WHEN attempted < midnight THEN attempted END AS attempted, CASE WHEN delayed < midnight THEN delayed END AS delayed
    FROM t JOIN days ON order_date < midnight
), g AS (
    SELECT *, greatest(deleted, sort_scan, hub_arrival, out_for_delivery, attempted, delayed) AS latest FROM m
), status AS (
    SELECT order_id, day, due_day,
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
), places AS (
    SELECT DISTINCT order_id, terminal_name FROM (
    WITH z AS (
        SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY zip ORDER BY updated_at DESC, id DESC) AS rn FROM zip_codes)
        WHERE rn = 1
    ), zones AS (
        SELECT id, name FROM (
            SELECT *, row_number() OVER (PARTITION BY name ORDER BY updated_at DESC, id DESC) AS rn
            FROM territories WHERE kind = 'zone') WHERE rn = 1
    ), terminals AS (SELECT id, name FROM territories WHERE kind = 'terminal')
    SELECT j.order_id, j.zip, substr(j.zip, 1, 5) AS zip5,
           coalesce(t.name, 'Missing Terminal') AS terminal_name,
           coalesce(zn.name, 'Missing Zone') AS zone_name
    FROM order_jobs j
    LEFT JOIN z ON z.zip = substr(j.zip, 1, 5)
    LEFT JOIN terminals t ON t.id = z.terminal_id
    LEFT JOIN zones zn ON zn.id = z.zone_id
    WHERE j.job_type = 'D')
)
SELECT day, coalesce(terminal_name, 'Missing Terminal') AS terminal_name, status, count(*) AS open_orders,
       count(*) FILTER (WHERE due_day <= day) AS overdue_orders
FROM status LEFT JOIN places USING (order_id)
WHERE status NOT IN ('Delivered', 'Returned to Sender', 'Deleted')
GROUP BY ALL
