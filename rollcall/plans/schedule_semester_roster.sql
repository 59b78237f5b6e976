-- Each schedule with course name and roster size per semester group.
WITH roster AS (
    SELECT semester AS semester_id, schedule_id, COUNT(DISTINCT student_id) AS total_student
    FROM enrollment GROUP BY semester, schedule_id
)
SELECT s.id AS schedule_id, s.start_dt, s.end_dt, c.name, r.semester_id, r.total_student
FROM course_schedule s
LEFT JOIN course c ON s.course_id = c.id
LEFT JOIN roster r ON r.schedule_id = s.id
