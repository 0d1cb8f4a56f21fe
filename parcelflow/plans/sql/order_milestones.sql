-- First event of each milestone type per order: earliest event_timestamp, ties to the lowest id;
-- out-for-delivery (10) events count only with a non-blank note.
WITH qualifying AS (
    SELECT order_id, event_id, event_timestamp, event_note,
           row_number() OVER (PARTITION BY order_id, event_id ORDER BY event_timestamp, id) AS rn
    FROM order_events
    WHERE event_id IN (2, 6, 8, 10, 11, 12, 13, 14)
      AND (event_id <> 10 OR (event_note IS NOT NULL AND trim(event_note) <> ''))
),
firsts AS (SELECT * FROM qualifying WHERE rn = 1)
SELECT o.order_id,
       max(CASE WHEN f.event_id = 2 THEN f.event_timestamp END) AS deleted_time,
       max(CASE WHEN f.event_id = 2 THEN f.event_note END) AS deleted_note,
       max(CASE WHEN f.event_id = 6 THEN f.event_timestamp END) AS sort_scan_time,
       max(CASE WHEN f.event_id = 6 THEN f.event_note END) AS sort_scan_note,
       max(CASE WHEN f.event_id = 8 THEN f.event_timestamp END) AS hub_arrival_time,
       max(CASE WHEN f.event_id = 8 THEN f.event_note END) AS hub_arrival_note,
       max(CASE WHEN f.event_id = 10 THEN f.event_timestamp END) AS out_for_delivery_time,
       max(CASE WHEN f.event_id = 10 THEN f.event_note END) AS out_for_delivery_note,
       max(CASE WHEN f.event_id = 11 THEN f.event_timestamp END) AS delivered_time,
       max(CASE WHEN f.event_id = 11 THEN f.event_note END) AS delivered_note,
       max(CASE WHEN f.event_id = 12 THEN f.event_timestamp END) AS attempted_time,
       max(CASE WHEN f.event_id = 12 THEN f.event_note END) AS attempted_note,
       max(CASE WHEN f.event_id = 13 THEN f.event_timestamp END) AS delayed_time,
       max(CASE WHEN f.event_id = 13 THEN f.event_note END) AS delayed_note,
       max(CASE WHEN f.event_id = 14 THEN f.event_timestamp END) AS returned_time,
       max(CASE WHEN f.event_id = 14 THEN f.event_note END) AS returned_note
FROM (SELECT DISTINCT order_id FROM order_events) o
LEFT JOIN firsts f ON f.order_id = o.order_id
GROUP BY o.order_id
