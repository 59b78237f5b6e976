-- Every schedule with its course name, NULL when the course is missing.
SELECT s.id AS schedule_id, s.course_id, s.lecturer_id, s.start_dt, s.end_dt, s.course_days, c.name
FROM course_schedule s LEFT JOIN course c ON s.course_id = c.id
