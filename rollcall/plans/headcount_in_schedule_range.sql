-- Daily headcounts matched to schedule rosters only inside the schedule's dates.
WITH headcount AS (
    SELECT attend_dt, schedule_id, COUNT(DISTINCT student_id) AS student_attending
    FROM course_attendance GROUP BY attend_dt, schedule_id
),
roster AS (
    SELECT semester AS semester_id, schedule_id, COUNT(DISTINCT student_id) AS total_student
    FROM enrollment GROUP BY semester, schedule_id
),
schedule_roster AS (
    SELECT s.id AS schedule_id, s.start_dt, s.end_dt, c.name, r.semester_id, r.total_student
    FROM course_schedule s
    LEFT JOIN course c ON s.course_id = c.id
    LEFT JOIN roster r ON r.schedule_id = s.id
)
SELECT h.attend_dt, h.schedule_id, h.student_attending, sr.name, sr.semester_id, sr.total_student
FROM headcount h
LEFT JOIN schedule_roster sr
  ON h.schedule_id = sr.schedule_id AND h.attend_dt BETWEEN sr.start_dt AND sr.end_dt
