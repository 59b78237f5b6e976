-- Newest version per id of each changelog, delete markers kept.
WITH logs AS (
    SELECT 'course' AS source_table, id, op, cdc_ts, seq FROM course_changelog
    UNION ALL SELECT 'schedule', id, op, cdc_ts, seq FROM schedule_changelog
    UNION ALL SELECT 'enrollment', id, op, cdc_ts, seq FROM enrollment_changelog
    UNION ALL SELECT 'course_attendance', id, op, cdc_ts, seq FROM attendance_changelog
)
SELECT source_table, id, op, cdc_ts, seq
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY source_table, id ORDER BY cdc_ts DESC, seq DESC) AS rn
      FROM logs)
WHERE rn = 1
