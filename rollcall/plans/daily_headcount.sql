-- Distinct students present per date and schedule, enrolled or not.
SELECT attend_dt, schedule_id, COUNT(DISTINCT student_id) AS student_attending
FROM course_attendance GROUP BY attend_dt, schedule_id
