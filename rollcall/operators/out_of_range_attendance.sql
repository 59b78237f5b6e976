-- Attendance outside its schedule's dates, with the first reason that applies.
WITH a AS (SELECT DISTINCT id, schedule_id, attend_dt FROM course_attendance WHERE attend_dt IS NOT NULL),
j AS (
    SELECT a.id, a.schedule_id, a.attend_dt, s.id AS sid, s.start_dt, s.end_dt
    FROM a LEFT JOIN course_schedule s ON a.schedule_id = s.id
),
r AS (
    SELECT *, CASE WHEN sid IS NULL THEN 'no_schedule'
                   WHEN start_dt IS NULL OR end_dt IS NULL OR end_dt < start_dt THEN 'no_range'
                   WHEN attend_dt < start_dt THEN 'before_start'
                   WHEN attend_dt > end_dt THEN 'after_end' END AS reason
    FROM j
)
SELECT id, schedule_id, attend_dt, reason,
       CAST(CASE reason WHEN 'before_start' THEN start_dt - attend_dt
                        WHEN 'after_end' THEN attend_dt - end_dt END AS INTEGER) AS days_outside
FROM r WHERE reason IS NOT NULL
