-- Planned sessions each enrolled student attended, per schedule and semester label.
WITH codes AS (
    SELECT id, start_dt, end_dt,
           list_transform(list_filter(list_transform(string_split(course_days, ','), lambda x: trim(x)),
                                      lambda x: regexp_full_match(x, '[0-9]+') AND TRY_CAST(x AS INTEGER) BETWEEN 1 AND 7),
                          lambda x: CAST(x AS INTEGER)) AS listed
    FROM course_schedule
),
planned AS (
    SELECT id AS schedule_id, CAST(d AS DATE) AS session_dt
    FROM codes, UNNEST(generate_series(CAST(start_dt AS TIMESTAMP), CAST(end_dt AS TIMESTAMP), INTERVAL 1 DAY)) AS t(d)
    WHERE start_dt IS NOT NULL AND end_dt IS NOT NULL AND start_dt <= end_dt
      AND list_contains(listed, dayofweek(CAST(d AS DATE)) + 1)
),
planned_count AS (SELECT schedule_id, COUNT(*) AS planned_sessions FROM planned GROUP BY schedule_id),
seen AS (
    SELECT DISTINCT student_id, schedule_id, attend_dt AS session_dt FROM course_attendance
    WHERE student_id IS NOT NULL AND schedule_id IS NOT NULL AND attend_dt IS NOT NULL
),
per_student AS (
    SELECT s.student_id, s.schedule_id,
           COUNT(p.session_dt) AS attended_sessions,
           COUNT(CASE WHEN p.session_dt IS NULL THEN 1 END) AS off_plan_dates
    FROM seen s LEFT JOIN planned p ON s.schedule_id = p.schedule_id AND s.session_dt = p.session_dt
    GROUP BY s.student_id, s.schedule_id
),
members AS (
    SELECT DISTINCT student_id, schedule_id, academic_year || '_S' || CAST(semester AS VARCHAR) AS semester_id
    FROM enrollment WHERE student_id IS NOT NULL AND schedule_id IS NOT NULL
)
SELECT m.student_id, m.schedule_id, m.semester_id,
       COALESCE(pc.planned_sessions, 0) AS planned_sessions,
       COALESCE(ps.attended_sessions, 0) AS attended_sessions,
       COALESCE(ps.off_plan_dates, 0) AS off_plan_dates,
       CASE WHEN COALESCE(pc.planned_sessions, 0) > 0
            THEN COALESCE(ps.attended_sessions, 0)::DOUBLE / pc.planned_sessions::DOUBLE * 100.0 END
           AS attendance_rate
FROM members m
LEFT JOIN per_student ps ON m.student_id = ps.student_id AND m.schedule_id = ps.schedule_id
LEFT JOIN planned_count pc ON m.schedule_id = pc.schedule_id
