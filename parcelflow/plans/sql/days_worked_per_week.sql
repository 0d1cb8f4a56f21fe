-- Distinct worked dates per driver and week ending Saturday.
SELECT upper(trim(last_name)) || ', ' || upper(trim(first_name)) AS final_name,
       CAST(date + CAST(6 - dayofweek(date) AS INTEGER) AS DATE) AS week_ending,
       count(DISTINCT date) AS days_worked
FROM driver_hours WHERE total_hours > 0 GROUP BY 1, 2
