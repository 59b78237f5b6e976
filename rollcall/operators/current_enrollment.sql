-- Live enrollments: newest version per id, unless it is a delete.
SELECT id, student_id, schedule_id, academic_year, semester, enroll_dt, cdc_ts, seq
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY cdc_ts DESC, seq DESC) AS rn
      FROM enrollment_changelog)
WHERE rn = 1 AND op <> 'd'
