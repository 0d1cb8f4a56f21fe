-- Sort-hub code of sort-scan events: first keyword found in the note, else its first three characters.
SELECT id, order_id, event_note,
    CASE WHEN event_note IS NULL THEN NULL
         WHEN contains(lower(event_note), 'sorter') THEN 'SRT'
         WHEN contains(lower(event_note), 'belt') THEN 'BLT'
         WHEN contains(lower(event_note), 'dock') THEN 'DCK'
         WHEN contains(lower(event_note), 'staging') THEN 'STG'
         WHEN contains(lower(event_note), 'lane') THEN 'LNE'
         ELSE upper(substr(event_note, 1, 3)) END AS hub_code
FROM order_events WHERE event_id = 6
