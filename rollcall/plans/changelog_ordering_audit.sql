-- Repeats, late and tied versions and deletes per changelog.
WITH logs AS (
    SELECT 'course' AS t, id, op, cdc_ts, seq FROM course_changelog
    UNION ALL SELECT 'schedule', id, op, cdc_ts, seq FROM schedule_changelog
    UNION ALL SELECT 'enrollment', id, op, cdc_ts, seq FROM enrollment_changelog
    UNION ALL SELECT 'course_attendance', id, op, cdc_ts, seq FROM attendance_changelog
),
v AS (SELECT DISTINCT t, id, op, cdc_ts, seq FROM logs),
w AS (
    SELECT *, MAX(cdc_ts) OVER (PARTITION BY t, id ORDER BY seq
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
    FROM v
),
agg AS (
    SELECT t, COUNT(*) AS versions, COUNT(DISTINCT id) AS ids,
           SUM(CASE WHEN cdc_ts < max_before THEN 1 ELSE 0 END) AS late,
           SUM(CASE WHEN cdc_ts = max_before THEN 1 ELSE 0 END) AS ties,
           SUM(CASE WHEN op = 'd' THEN 1 ELSE 0 END) AS deletes
    FROM w GROUP BY t
),
r AS (SELECT t, COUNT(*) AS rows FROM logs GROUP BY t)
SELECT agg.t AS source_table, r.rows, agg.versions, agg.ids, r.rows - agg.versions AS repeats,
       CAST(agg.late AS BIGINT) AS late, CAST(agg.ties AS BIGINT) AS ties, CAST(agg.deletes AS BIGINT) AS deletes
FROM agg JOIN r ON agg.t = r.t
