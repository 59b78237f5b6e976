-- Distinct enrolled students per semester number and schedule.
SELECT semester AS semester_id, schedule_id, COUNT(DISTINCT student_id) AS total_student
FROM enrollment GROUP BY semester, schedule_id
