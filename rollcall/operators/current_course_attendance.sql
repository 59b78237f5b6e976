-- Live attendance records: newest version per id, unless it is a delete.
SELECT id, student_id, schedule_id, attend_dt, cdc_ts, seq
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY cdc_ts DESC, seq DESC) AS rn
      FROM attendance_changelog)
WHERE rn = 1 AND op <> 'd'
