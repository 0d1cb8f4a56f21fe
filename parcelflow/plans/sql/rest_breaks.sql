-- Rest breaks per line from the day's running paid hours (a recursive walk over the ordered lines).
WITH RECURSIVE l AS (
    SELECT DISTINCT * FROM driver_hours
), o AS (
    SELECT report_id, upper(trim(last_name)) || ', ' || upper(trim(first_name)) AS final_name, date, clock_in, clock_out,
           reg_hours + ot_hours + dt_hours AS paid_hours,
           CAST(reg_hours AS DECIMAL(30, 6)) + CAST(ot_hours AS DECIMAL(30, 6)) + CAST(dt_hours AS DECIMAL(30, 6)) AS paid_dec,
           row_number() OVER (PARTITION BY upper(trim(last_name)) || ', ' || upper(trim(first_name)), date
               ORDER BY clock_in NULLS LAST, clock_out NULLS LAST,
                        reg_hours + ot_hours + dt_hours DESC NULLS LAST, report_id NULLS LAST) AS pos
    FROM l
), walk AS (
    SELECT final_name, date, pos, paid_dec AS r, CAST(0 AS INTEGER) AS prev_c FROM o WHERE pos = 1
    UNION ALL
    SELECT o.final_name, o.date, o.pos, w.r + o.paid_dec,
           CAST(CASE WHEN w.r < 2 THEN 0 ELSE round(round(w.r, 2) / 4, 0) END AS INTEGER)
    FROM walk w JOIN o ON o.final_name = w.final_name AND o.date = w.date AND o.pos = w.pos + 1
), c AS (
    SELECT *, CAST(CASE WHEN r < 2 THEN 0 ELSE round(round(r, 2) / 4, 0) END AS INTEGER) AS cur_c FROM walk
)
SELECT o.report_id, o.final_name, o.date, o.clock_in, o.clock_out, o.paid_hours,
       CAST(c.cur_c - c.prev_c AS INTEGER) AS breaks,
       CAST(round(CAST((c.cur_c - c.prev_c) / 6.0 AS DECIMAL(30, 6)), 2) AS DOUBLE) AS break_time
FROM o JOIN c ON c.final_name = o.final_name AND c.date = o.date AND c.pos = o.pos
