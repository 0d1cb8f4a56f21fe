-- Order time as wall clock of each delivery job's area.
WITH j AS (
    SELECT j.order_id, j.zip, j.state, o.order_date,
        CASE WHEN substr(j.zip, 1, 5) IN ('92480', '95180') THEN 'America/Denver'
             WHEN j.state = 'AZ' THEN 'America/Phoenix'
             ELSE 'America/Los_Angeles' END AS time_zone
    FROM order_jobs j JOIN parcel_orders o ON o.id = j.order_id
    WHERE j.job_type = 'D'
)
SELECT order_id, zip, state, time_zone, timezone(time_zone, timezone('UTC', order_date)) AS order_date_local FROM j
