-- Attendance by students with no enrollment in that schedule.
SELECT DISTINCT a.id, a.student_id, a.schedule_id, a.attend_dt
FROM course_attendance a
WHERE a.student_id IS NOT NULL AND a.schedule_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM enrollment e
                  WHERE e.student_id = a.student_id AND e.schedule_id = a.schedule_id)
