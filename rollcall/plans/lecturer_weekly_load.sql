-- Teaching load per lecturer and Sunday week over the changelogs' current state.
WITH live_schedule AS (
    SELECT id, lecturer_id FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY cdc_ts DESC, seq DESC) AS rn
                                 FROM schedule_changelog) WHERE rn = 1 AND op <> 'd'
),
live_attendance AS (
    SELECT schedule_id, attend_dt, student_id
    FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY cdc_ts DESC, seq DESC) AS rn
          FROM attendance_changelog) WHERE rn = 1 AND op <> 'd'
)
SELECT s.lecturer_id, CAST(year(a.attend_dt) AS INTEGER) AS year,
       CAST(strftime(a.attend_dt, '%U') AS INTEGER) AS week_id,
       COUNT(DISTINCT a.schedule_id) AS schedules,
       COUNT(DISTINCT (a.schedule_id, a.attend_dt)) AS sessions,
       COUNT(DISTINCT a.student_id) AS attendees
FROM live_attendance a JOIN live_schedule s ON a.schedule_id = s.id
WHERE s.lecturer_id IS NOT NULL AND a.schedule_id IS NOT NULL AND a.attend_dt IS NOT NULL
GROUP BY 1, 2, 3
