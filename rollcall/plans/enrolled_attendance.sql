-- Current attendance of enrolled students with the matching enrollment's label.
WITH live_course AS (
    SELECT id, name FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY cdc_ts DESC, seq DESC) AS rn
                          FROM course_changelog) WHERE rn = 1 AND op <> 'd'
),
live_schedule AS (
    SELECT id, course_id, start_dt, end_dt FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY cdc_ts DESC, seq DESC) AS rn
                          FROM schedule_changelog) WHERE rn = 1 AND op <> 'd'
),
live_enrollment AS (
    SELECT id, student_id, schedule_id, academic_year, semester
    FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY cdc_ts DESC, seq DESC) AS rn
          FROM enrollment_changelog) WHERE rn = 1 AND op <> 'd'
),
live_attendance AS (
    SELECT id, student_id, schedule_id, attend_dt
    FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY cdc_ts DESC, seq DESC) AS rn
          FROM attendance_changelog) WHERE rn = 1 AND op <> 'd'
)
SELECT a.id, e.id AS enrollment_id, a.student_id, a.schedule_id, a.attend_dt,
       e.academic_year || '_S' || CAST(e.semester AS VARCHAR) AS semester_id
FROM live_attendance a
JOIN live_enrollment e ON a.student_id = e.student_id AND a.schedule_id = e.schedule_id
WHERE a.attend_dt IS NOT NULL
