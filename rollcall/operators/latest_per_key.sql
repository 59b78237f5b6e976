-- Newest version of each enrollment id by (cdc_ts, seq), delete markers kept.
SELECT id, student_id, schedule_id, academic_year, semester, enroll_dt, op, cdc_ts, source_table, seq
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY cdc_ts DESC, seq DESC) AS rn
      FROM enrollment_changelog)
WHERE rn = 1
