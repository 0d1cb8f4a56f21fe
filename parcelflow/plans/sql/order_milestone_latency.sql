-- Hours from first sort scan to first delivery per terminal and Pacific delivery day.
WITH m AS (
    SELECT order_id,
           min(CASE WHEN event_id = 6 THEN event_timestamp END) AS sort_t,
           min(CASE WHEN event_id = 11 THEN event_timestamp END) AS deliv_t
    FROM order_events GROUP BY order_id
), z AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY zip ORDER BY updated_at DESC, id DESC) AS rn FROM zip_codes)
    WHERE rn = 1
), term AS (
    SELECT DISTINCT j.order_id, coalesce(t.name, 'Missing Terminal') AS terminal_name
    FROM order_jobs j
    LEFT JOIN z ON z.zip = substr(j.zip, 1, 5)
    LEFT JOIN territories t ON t.kind = 'terminal' AND t.id = z.terminal_id
    WHERE j.job_type = 'D'
)
SELECT terminal_name, CAST(timezone('America/Los_Angeles', timezone('UTC', deliv_t)) AS DATE) AS day,
       count(*) AS orders,
       avg(epoch_us(deliv_t) - epoch_us(sort_t)) / 3.6e9 AS mean_hours,
       max(epoch_us(deliv_t) - epoch_us(sort_t)) / 3.6e9 AS max_hours
FROM m JOIN term USING (order_id)
WHERE sort_t IS NOT NULL AND deliv_t IS NOT NULL
GROUP BY ALL
