-- Live schedules: newest version per id, unless it is a delete.
SELECT id, course_id, lecturer_id, start_dt, end_dt, course_days, cdc_ts, seq
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY cdc_ts DESC, seq DESC) AS rn
      FROM schedule_changelog)
WHERE rn = 1 AND op <> 'd'
