-- Weekly attendance percentage per semester number, study week and course name.
WITH headcount AS (
    SELECT schedule_id, attend_dt, COUNT(DISTINCT student_id) AS student_attending
    FROM course_attendance
    WHERE schedule_id IS NOT NULL AND attend_dt IS NOT NULL
    GROUP BY schedule_id, attend_dt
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
),
fact AS (
    SELECT h.schedule_id, h.attend_dt, h.student_attending, sr.name, sr.semester_id, sr.total_student
    FROM headcount h
    LEFT JOIN schedule_roster sr
      ON h.schedule_id = sr.schedule_id AND h.attend_dt BETWEEN sr.start_dt AND sr.end_dt
),
weeks AS (
    SELECT schedule_id, attend_dt,
           CAST(DENSE_RANK() OVER (PARTITION BY schedule_id
                ORDER BY date_trunc('month', attend_dt), CAST(strftime(attend_dt, '%U') AS INTEGER)) AS INTEGER) AS week_id
    FROM (SELECT DISTINCT schedule_id, attend_dt FROM headcount)
)
SELECT f.semester_id AS semester, w.week_id, f.name AS course_name,
       CASE WHEN SUM(f.total_student) <> 0
            THEN 100.0::DOUBLE * SUM(f.student_attending)::DOUBLE / SUM(f.total_student)::DOUBLE END
           AS attendance_percentage
FROM fact f JOIN weeks w ON f.schedule_id = w.schedule_id AND f.attend_dt = w.attend_dt
GROUP BY f.semester_id, w.week_id, f.name
ORDER BY semester NULLS FIRST, course_name NULLS FIRST, week_id NULLS FIRST
