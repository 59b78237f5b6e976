-- Change messages of the listed school_data tables, rows unchanged.
SELECT topic, "partition", "offset", "key", "value", "timestamp"
FROM cdc_messages
WHERE regexp_extract(topic, '^.+\.school_data\.([^.]+)$', 1) IN ('course', 'schedule', 'enrollment', 'course_attendance')
