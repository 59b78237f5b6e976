-- Messages arriving after a newer (late) or equally new (tie) change of the same row.
WITH msgs AS (
    SELECT DISTINCT topic, "partition", "offset", "value", regexp_extract(topic, '^l1_lake_(.+)$', 1) AS tbl
    FROM lake_messages
),
decoded AS (
    SELECT *, TRY(decode("value")) AS vtext FROM msgs
),
objects AS (
    SELECT *, CASE WHEN vtext IS NOT NULL AND json_valid(vtext) AND json_type(vtext) = 'OBJECT'
                   THEN CAST(vtext AS JSON) END AS v
    FROM decoded
),
parsed AS (
    SELECT * FROM objects
    WHERE v IS NOT NULL
      AND tbl IN ('course', 'schedule', 'enrollment', 'course_attendance')
      AND len(list_filter(CASE tbl
                             WHEN 'course' THEN ['id']
                             WHEN 'schedule' THEN ['id', 'course_id', 'lecturer_id', 'start_dt', 'end_dt']
                             WHEN 'enrollment' THEN ['id', 'student_id', 'schedule_id', 'semester', 'enroll_dt']
                             WHEN 'course_attendance' THEN ['id', 'student_id', 'schedule_id', 'attend_dt']
                             END,
                          lambda f: COALESCE(json_type(v -> f), 'NULL') NOT IN ('UBIGINT', 'BIGINT', 'NULL'))) = 0
      AND json_type(v -> 'op') = 'VARCHAR'
      AND json_type(v -> 'cdc_ts') IN ('UBIGINT', 'BIGINT')
      AND json_type(v -> 'source_table') = 'VARCHAR'
),
ordered AS (
    SELECT v ->> 'source_table' AS source_table, CAST(v ->> 'id' AS BIGINT) AS id,
           "partition" AS topic_partition, "offset" AS topic_offset, CAST(v ->> 'cdc_ts' AS BIGINT) AS cdc_ts
    FROM parsed
),
flagged AS (
    SELECT *, MAX(cdc_ts) OVER (PARTITION BY source_table, id ORDER BY topic_partition, topic_offset
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen_cdc_ts
    FROM ordered
)
SELECT source_table, id, topic_partition, topic_offset, cdc_ts, max_seen_cdc_ts,
       CASE WHEN cdc_ts < max_seen_cdc_ts THEN 'late' ELSE 'tie' END AS kind
FROM flagged WHERE cdc_ts <= max_seen_cdc_ts
