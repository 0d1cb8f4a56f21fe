-- Clock audit message per distinct timecard line.
WITH l AS (
    SELECT DISTINCT * FROM driver_hours
), n AS (
    SELECT report_id, upper(trim(last_name)) || ', ' || upper(trim(first_name)) AS final_name, date, clock_in, clock_out,
           total_hours, date_trunc('minute', clock_in) AS fin, date_trunc('minute', clock_out) AS fout,
           sum(CAST(reg_hours AS DECIMAL(30, 6)) + CAST(ot_hours AS DECIMAL(30, 6)) + CAST(dt_hours AS DECIMAL(30, 6)))
               OVER (PARTITION BY upper(trim(last_name)) || ', ' || upper(trim(first_name)), date) AS day_paid
    FROM l
), w AS (
    SELECT *,
        lag(fin) OVER s AS p_in, lag(fout) OVER s AS p_out, lag(total_hours) OVER s AS p_total,
        lead(fin) OVER s AS n_in, lead(fout) OVER s AS n_out, lead(total_hours) OVER s AS n_total
    FROM n
    WINDOW s AS (PARTITION BY final_name ORDER BY clock_in NULLS LAST, clock_out NULLS LAST, report_id NULLS LAST)
), f AS (
    SELECT *,
        coalesce(total_hours > 0 AND fout IS NOT NULL AND p_total > 0 AND p_out IS NOT NULL
                 AND greatest(fin, p_in) < least(fout, p_out), false)
        OR coalesce(total_hours > 0 AND fout IS NOT NULL AND n_total > 0 AND n_out IS NOT NULL
                 AND greatest(fin, n_in) < least(fout, n_out), false) AS overlap,
        CAST(CAST(round(day_paid, 2) AS DOUBLE) AS VARCHAR) AS x
    FROM w
)
SELECT report_id, final_name, date, clock_in, clock_out,
    CASE WHEN clock_out IS NULL THEN 'Still Clocked-In - Must Fix'
         WHEN overlap THEN 'Overlapping Shifts - Must Fix'
         WHEN clock_in > clock_out THEN 'Clock-In After Clock-Out - Must Fix'
         WHEN day_paid > 20 THEN 'Excessive Hours: ' || x || ' - Must Fix'
         WHEN day_paid > 14 THEN 'High Hours: ' || x || ' - Please Confirm'
    END AS message
FROM f
