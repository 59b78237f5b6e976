-- The compacted report table: one row per key, newest calculation_time, then greater percentage.
SELECT semester_id, week_id, course_name, attendance_pct, calculation_time
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY semester_id, week_id, course_name
                                   ORDER BY calculation_time DESC, attendance_pct DESC) AS rn
      FROM weekly_report)
WHERE rn = 1
