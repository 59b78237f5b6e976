-- Validity interval of each non-delete enrollment version.
WITH versions AS (
    SELECT DISTINCT id, student_id, schedule_id, academic_year, semester, enroll_dt, op, cdc_ts, seq
    FROM enrollment_changelog
),
ranged AS (
    SELECT *, LEAD(cdc_ts) OVER (PARTITION BY id ORDER BY cdc_ts, seq) AS valid_to FROM versions
)
SELECT id, seq, student_id, schedule_id, academic_year, semester, cdc_ts AS valid_from, valid_to,
       valid_to IS NULL AS is_current
FROM ranged WHERE op <> 'd'
