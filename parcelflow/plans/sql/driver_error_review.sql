-- Open audit errors of active staff, once for each group that reviews their hub.
WITH errors AS (
    SELECT *, lunch_errors IS NOT NULL AS about_lunch, pod_errors IS NOT NULL OR end_of_shift_protocol IS NOT NULL AS about_scans
    FROM audited_lines
    WHERE employee_status = 'A'
      AND coalesce(clock_in_clock_out_errors, lunch_errors, pod_errors, end_of_shift_protocol) IS NOT NULL
), approved AS (
    SELECT upper(name) AS name, coalesce(route, '') AS route,
           try_strptime(nullif(clock_in, ''), '%m/%d/%Y %H:%M') AS clock_in, try_strptime(nullif(clock_out, ''), '%m/%d/%Y %H:%M') AS clock_out,
           try_strptime(nullif(lunch_start, ''), '%m/%d/%Y %H:%M') AS lunch_start, try_strptime(nullif(lunch_end, ''), '%m/%d/%Y %H:%M') AS lunch_end
    FROM reviewed_errors r
    WHERE approved = 'True'
      AND NOT EXISTS (
          SELECT 1 FROM (VALUES (r.clock_in), (r.clock_out), (r.lunch_start), (r.lunch_end)) AS v(x)
          WHERE coalesce(x, '') <> '' AND NOT regexp_full_match(x, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}'))
), still_open AS (
    SELECT * FROM errors e
    WHERE lower(concat_ws(' ', clock_in_clock_out_errors, lunch_errors, end_of_shift_protocol)) LIKE '%fix%'
       OR NOT EXISTS (
          SELECT 1 FROM approved a
          WHERE a.name = upper(e.name) AND a.route = coalesce(e.route, '')
            AND a.clock_in IS NOT DISTINCT FROM date_trunc('minute', e.clock_in)
            AND a.clock_out IS NOT DISTINCT FROM date_trunc('minute', e.clock_out)
            AND a.lunch_start IS NOT DISTINCT FROM CASE WHEN about_lunch THEN date_trunc('minute', e.lunch_start) END
            AND a.lunch_end IS NOT DISTINCT FROM CASE WHEN about_lunch THEN date_trunc('minute', e.lunch_end) END)
)
SELECT g.review_group, false AS approved,
       list_aggregate(list_transform(regexp_extract_all(lower(e.name), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || x[2:]), 'string_agg', '') AS name,
       e.hub, coalesce(route, '') AS route, strftime(date, '%Y-%m-%d') AS date,
       coalesce(strftime(clock_in, '%m/%d/%Y %H:%M'), '') AS clock_in, coalesce(strftime(clock_out, '%m/%d/%Y %H:%M'), '') AS clock_out,
       reg_hours, ot_hours, dt_hours, coalesce(clock_in_clock_out_errors, '') AS clock_in_clock_out_errors,
       coalesce(CASE WHEN about_lunch THEN strftime(lunch_start, '%m/%d/%Y %H:%M') END, '') AS lunch_start,
       coalesce(CASE WHEN about_lunch THEN strftime(lunch_end, '%m/%d/%Y %H:%M') END, '') AS lunch_end,
       coalesce(lunch_errors, '') AS lunch_errors,
       coalesce(CASE WHEN about_scans THEN strftime(first_pod, '%H:%M') END, '') AS first_pod,
       coalesce(CASE WHEN about_scans THEN strftime(second_pod, '%H:%M') END, '') AS second_pod,
       coalesce(CASE WHEN about_scans THEN strftime(tenth_pod, '%H:%M') END, '') AS tenth_pod,
       coalesce(CASE WHEN about_scans THEN strftime(tenth_last_pod, '%H:%M') END, '') AS tenth_last_pod,
       coalesce(CASE WHEN about_scans THEN strftime(second_last_pod, '%H:%M') END, '') AS second_last_pod,
       coalesce(CASE WHEN about_scans THEN strftime(last_pod, '%H:%M') END, '') AS last_pod,
       coalesce(pod_errors, '') AS pod_errors, coalesce(end_of_shift_protocol, '') AS end_of_shift_protocol
FROM still_open e
JOIN (SELECT DISTINCT value, review_group FROM delivery_rules WHERE rule = 'hub' AND review_group IS NOT NULL) g ON g.value = e.hub
