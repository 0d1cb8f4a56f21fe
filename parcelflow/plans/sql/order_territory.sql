-- Terminal and zone of each delivery job through its ZIP5's newest mapping; zones deduplicated by name.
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
