-- Stored slice of the latest pay period: its distinct export lines.
WITH s AS (
    SELECT DISTINCT * FROM driver_hours
    WHERE substr(report_id, 1, 5) = (SELECT max(substr(report_id, 1, 5)) FROM driver_hours)
)
SELECT report_id, last_name, first_name, date, clock_in, clock_out, total_hours FROM s
