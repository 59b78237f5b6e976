WITH seen AS (
  SELECT schedule_id, student_id, count(DISTINCT attend_dt) AS days, min(attend_dt) AS first_day, max(attend_dt) AS last_day
  FROM course_attendance GROUP BY ALL
)
SELECT schedule_id, student_id,
       EXISTS (SELECT 1 FROM enrollment e WHERE e.schedule_id = p.schedule_id AND e.student_id = p.student_id) AS enrolled,
       coalesce(days, 0) AS days, first_day, last_day
FROM (SELECT schedule_id, student_id FROM enrollment UNION SELECT schedule_id, student_id FROM course_attendance) p
LEFT JOIN seen USING (schedule_id, student_id)
WHERE schedule_id IS NOT NULL AND student_id IS NOT NULL
