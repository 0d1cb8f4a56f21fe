-- Orders due before 2026-01-16 and still open at 18:00 UTC of that day.
WITH status AS (
    WITH t AS (
        SELECT o.id AS order_id, o.service_name,
            (SELECT min(e.event_timestamp) FROM order_events e WHERE e.event_timestamp <= TIMESTAMP '2026-01-16 18:00:00' AND e.order_id = o.id AND e.event_id = 2) AS deleted,
            (SELECT min(e.event_timestamp) FROM order_events e WHERE e.event_timestamp <= TIMESTAMP '2026-01-16 18:00:00' AND e.order_id = o.id AND e.event_id = 6) AS sort_scan,
            (SELECT min(e.event_timestamp) FROM order_events e WHERE e.event_timestamp <= TIMESTAMP '2026-01-16 18:00:00' AND e.order_id = o.id AND e.event_id = 8) AS hub_arrival,
            (SELECT min(e.event_timestamp) FROM order_events e WHERE e.event_timestamp <= TIMESTAMP '2026-01-16 18:00:00' AND e.order_id = o.id AND e.event_id = 10
                 AND e.event_note IS NOT NULL AND trim(e.event_note) <> '') AS out_for_delivery,
            (SELECT min(e.event_timestamp) FROM order_events e WHERE e.event_timestamp <= TIMESTAMP '2026-01-16 18:00:00' AND e.order_id = o.id AND e.event_id = 11) AS delivered,
            (SELECT min(e.event_timestamp) FROM order_events e WHERE e.event_timestamp <= TIMESTAMP '2026-01-16 18:00:00' AND e.order_id = o.id AND e.event_id = 12) AS attempted,
            (SELECT min(e.event_timestamp) FROM order_events e WHERE e.event_timestamp <= TIMESTAMP '2026-01-16 18:00:00' AND e.order_id = o.id AND e.event_id = 13) AS delayed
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
), places AS (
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
    WHERE j.job_type = 'D'
)
SELECT DISTINCT o.id AS order_id, coalesce(p.terminal_name, 'Missing Terminal') AS terminal_name, o.order_number, a.account_number,
       CAST(o.due_date AS DATE) AS due_day, CAST(DATE '2026-01-16' - CAST(o.due_date AS DATE) AS INTEGER) AS days_late, s.status
FROM parcel_orders o
JOIN status s ON s.order_id = o.id
LEFT JOIN places p ON p.order_id = o.id
LEFT JOIN shipper_accounts a ON a.id = o.customer_id
WHERE o.order_date <= TIMESTAMP '2026-01-16 18:00:00' AND CAST(o.due_date AS DATE) < DATE '2026-01-16'
  AND s.status NOT IN ('Delivered', 'Returned to Sender', 'Deleted')
