-- Hours per driver and pay week over distinct timecard lines.
WITH l AS (SELECT DISTINCT * FROM driver_hours)
SELECT upper(trim(last_name)) || ', ' || upper(trim(first_name)) AS final_name,
       CAST(date + CAST(6 - dayofweek(date) AS INTEGER) AS DATE) AS week_ending,
       count(*) AS lines, sum(reg_hours) AS reg, sum(ot_hours) AS ot, sum(dt_hours) AS dt,
       sum(reg_hours + ot_hours + dt_hours) AS paid, sum(total_hours) AS total
FROM l GROUP BY 1, 2
