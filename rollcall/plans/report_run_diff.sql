-- Per report key, the change of the percentage between its two most recent runs.
WITH runs AS (
    SELECT semester_id, week_id, course_name, calculation_time, MAX(attendance_pct) AS pct
    FROM weekly_report GROUP BY semester_id, week_id, course_name, calculation_time
),
ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY semester_id, week_id, course_name
                                 ORDER BY calculation_time DESC) AS rn
    FROM runs
)
SELECT l.semester_id, l.week_id, l.course_name, p.calculation_time AS previous_time, p.pct AS previous_pct,
       l.calculation_time AS latest_time, l.pct AS latest_pct, l.pct - p.pct AS delta
FROM ranked l JOIN ranked p
  ON l.semester_id IS NOT DISTINCT FROM p.semester_id AND l.week_id IS NOT DISTINCT FROM p.week_id
 AND l.course_name IS NOT DISTINCT FROM p.course_name
WHERE l.rn = 1 AND p.rn = 2
