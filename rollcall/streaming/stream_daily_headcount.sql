-- Distinct students per schedule and date over the current attendance state.
WITH live AS (
    SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY cdc_ts DESC, seq DESC) AS rn
                   FROM attendance_changelog)
    WHERE rn = 1 AND op <> 'd'
)
SELECT schedule_id, attend_dt, COUNT(DISTINCT student_id) AS student_attending
FROM live
WHERE schedule_id IS NOT NULL AND attend_dt IS NOT NULL AND student_id IS NOT NULL
GROUP BY schedule_id, attend_dt
