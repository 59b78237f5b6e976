-- Rosters none of whose enrolled students ever attended that schedule.
WITH rosters AS (
    SELECT schedule_id, semester, COUNT(DISTINCT student_id) AS enrolled
    FROM enrollment WHERE schedule_id IS NOT NULL GROUP BY schedule_id, semester
)
SELECT r.schedule_id, r.semester, r.enrolled FROM rosters r
WHERE NOT EXISTS (
    SELECT 1 FROM enrollment e JOIN course_attendance a
      ON a.student_id = e.student_id AND a.schedule_id = e.schedule_id
    WHERE e.schedule_id = r.schedule_id AND e.semester IS NOT DISTINCT FROM r.semester)
