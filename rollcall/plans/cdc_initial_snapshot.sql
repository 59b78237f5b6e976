-- Every schedule row as a snapshot event at 2024-01-01 00:00:00 UTC.
SELECT id, course_id, lecturer_id, start_dt, end_dt, course_days, 'r' AS op,
       TIMESTAMPTZ '2024-01-01 00:00:00+00' AS cdc_ts, 'schedule' AS source_table, CAST(-1 AS BIGINT) AS seq
FROM course_schedule
