-- Every value each report key took, with the interval it was current.
WITH runs AS (
    SELECT semester_id, week_id, course_name, calculation_time, MAX(attendance_pct) AS attendance_pct
    FROM weekly_report GROUP BY semester_id, week_id, course_name, calculation_time
)
SELECT semester_id, week_id, course_name, attendance_pct, calculation_time AS valid_from,
       LEAD(calculation_time) OVER (PARTITION BY semester_id, week_id, course_name ORDER BY calculation_time) AS valid_to,
       LEAD(calculation_time) OVER (PARTITION BY semester_id, week_id, course_name ORDER BY calculation_time) IS NULL AS is_current
FROM runs
