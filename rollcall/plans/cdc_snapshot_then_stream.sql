-- Schedule snapshot loaded once, then the changelog applied: current version per id.
WITH versions AS (
    SELECT CAST(id AS VARCHAR) AS id, CAST(course_id AS VARCHAR) AS course_id,
           CAST(lecturer_id AS VARCHAR) AS lecturer_id, start_dt, end_dt, course_days, 'r' AS op,
           TIMESTAMPTZ '2024-01-01 00:00:00+00' AS cdc_ts, CAST(-1 AS BIGINT) AS seq
    FROM course_schedule
    UNION ALL
    SELECT id, course_id, lecturer_id, start_dt, end_dt, course_days, op, cdc_ts, seq FROM schedule_changelog
)
SELECT id, course_id, lecturer_id, start_dt, end_dt, course_days, op, cdc_ts, seq
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY cdc_ts DESC, seq DESC) AS rn FROM versions)
WHERE rn = 1 AND op <> 'd'
