-- Valid change messages of enrollment flattened: row image, op, change time and source table.
WITH msgs AS (
    SELECT DISTINCT topic, "partition", "offset", "key", "value",
           regexp_extract(topic, '^.+\.school_data\.([^.]+)$', 1) AS tbl
    FROM cdc_messages
),
listed AS (
    SELECT *, TRY(decode("value")) AS vtext, TRY(decode("key")) AS ktext FROM msgs
    WHERE tbl IN ('course', 'schedule', 'enrollment', 'course_attendance') AND "value" IS NOT NULL
),
parsed AS (
    SELECT *,
           CASE WHEN vtext IS NOT NULL AND json_valid(vtext) AND json_type(vtext) = 'OBJECT'
                THEN CAST(vtext AS JSON) END AS v,
           CASE WHEN ktext IS NOT NULL AND json_valid(ktext) AND json_type(ktext) = 'OBJECT'
                THEN CAST(ktext AS JSON) END AS k
    FROM listed
),
fields AS (
    SELECT *,
           CASE WHEN list_contains(json_keys(v), 'op') THEN v -> 'op' ELSE k -> 'op' END AS op_j,
           CASE WHEN list_contains(json_keys(v), 'ts_ms') THEN v -> 'ts_ms' ELSE k -> 'ts_ms' END AS ts_j,
           CASE WHEN list_contains(json_keys(v), 'source') THEN v -> 'source' ELSE k -> 'source' END AS src_j,
           CASE WHEN list_contains(json_keys(v), 'before') THEN v -> 'before' ELSE k -> 'before' END AS before_j,
           CASE WHEN list_contains(json_keys(v), 'after') THEN v -> 'after' ELSE k -> 'after' END AS after_j
    FROM parsed
),
img AS (
    SELECT *, CASE WHEN json_type(op_j) = 'VARCHAR' THEN op_j ->> '$' END AS op,
           CASE WHEN (CASE WHEN json_type(op_j) = 'VARCHAR' THEN op_j ->> '$' END) = 'd'
                THEN before_j ELSE after_j END AS image
    FROM fields
),
checked AS (
    SELECT *,
           CASE
             WHEN vtext IS NULL THEN 'not_utf8'
             WHEN v IS NULL THEN 'bad_json'
             WHEN COALESCE(op_j ->> '$', '') NOT IN ('r', 'c', 'u', 'd')
                  OR COALESCE(json_type(ts_j), '') NOT IN ('UBIGINT', 'BIGINT')
                  OR COALESCE(json_type(src_j), '') <> 'OBJECT' OR (src_j ->> 'table') IS NULL
                  OR COALESCE(json_type(image), '') <> 'OBJECT' THEN 'missing_field'
             WHEN len(list_filter(
                    CASE tbl WHEN 'course' THEN ['id']
                             WHEN 'schedule' THEN ['id', 'course_id', 'lecturer_id', 'start_dt', 'end_dt']
                             WHEN 'enrollment' THEN ['id', 'student_id', 'schedule_id', 'semester', 'enroll_dt']
                             ELSE ['id', 'student_id', 'schedule_id', 'attend_dt'] END,
                    lambda f: COALESCE(json_type(image -> f), 'NULL') NOT IN ('UBIGINT', 'BIGINT', 'NULL'))) > 0
                  THEN 'bad_type'
           END AS reason
    FROM img
)
SELECT CAST(image ->> 'id' AS BIGINT) AS id, CAST(image ->> 'student_id' AS BIGINT) AS student_id,
       CAST(image ->> 'schedule_id' AS BIGINT) AS schedule_id, image ->> 'academic_year' AS academic_year,
       CAST(image ->> 'semester' AS INTEGER) AS semester, CAST(image ->> 'enroll_dt' AS INTEGER) AS enroll_dt,
       op, CAST(ts_j ->> '$' AS BIGINT) AS cdc_ts, src_j ->> 'table' AS source_table,
       "partition" AS topic_partition, "offset" AS topic_offset
FROM checked WHERE reason IS NULL AND (src_j ->> 'table') = 'enrollment'
