-- Daily change volume per source table and operation across the changelogs.
WITH v AS (
    SELECT DISTINCT 'c' AS log, source_table, op, id, seq, CAST(timezone('UTC', cdc_ts) AS DATE) AS day FROM course_changelog
    UNION ALL SELECT DISTINCT 's', source_table, op, id, seq, CAST(timezone('UTC', cdc_ts) AS DATE) FROM schedule_changelog
    UNION ALL SELECT DISTINCT 'e', source_table, op, id, seq, CAST(timezone('UTC', cdc_ts) AS DATE) FROM enrollment_changelog
    UNION ALL SELECT DISTINCT 'a', source_table, op, id, seq, CAST(timezone('UTC', cdc_ts) AS DATE) FROM attendance_changelog
)
SELECT source_table, op, day, COUNT(*) AS changes, COUNT(DISTINCT id) AS ids
FROM v GROUP BY source_table, op, day
