-- Schedule changelog rows encoded as change messages: JSON key and envelope.
WITH images AS (
    SELECT seq, op, source_table, cdc_ts,
           struct_pack(id := TRY_CAST(id AS BIGINT), course_id := TRY_CAST(course_id AS BIGINT),
                       lecturer_id := TRY_CAST(lecturer_id AS BIGINT),
                       start_dt := CAST(start_dt - DATE '1970-01-01' AS INTEGER),
                       end_dt := CAST(end_dt - DATE '1970-01-01' AS INTEGER),
                       course_days := course_days) AS image,
           TRY_CAST(id AS BIGINT) AS key_id
    FROM schedule_changelog
)
SELECT seq,
       encode(CAST(to_json(struct_pack(id := key_id)) AS VARCHAR)) AS "key",
       encode(CAST(to_json(struct_pack(
           before := CASE WHEN op = 'd' THEN image END,
           after := CASE WHEN op <> 'd' THEN image END,
           op := op,
           ts_ms := epoch_ms(cdc_ts),
           source := struct_pack(schema := 'school_data', "table" := source_table))) AS VARCHAR)) AS "value"
FROM images
