-- The same student, schedule and date recorded more than once.
SELECT student_id, schedule_id, attend_dt, COUNT(*) AS row_count, COUNT(DISTINCT id) AS id_count,
       MIN(id) AS first_id
FROM course_attendance
WHERE student_id IS NOT NULL AND schedule_id IS NOT NULL AND attend_dt IS NOT NULL
GROUP BY student_id, schedule_id, attend_dt
HAVING COUNT(*) > 1
