-- Creates, updates and deletes from the schedule copy to the changelog's current schedules.
WITH live AS (
    SELECT TRY_CAST(id AS BIGINT) AS id, TRY_CAST(course_id AS BIGINT) AS course_id,
           TRY_CAST(lecturer_id AS BIGINT) AS lecturer_id, start_dt, end_dt, course_days
    FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY cdc_ts DESC, seq DESC) AS rn
          FROM schedule_changelog)
    WHERE rn = 1 AND op <> 'd'
),
pairs AS (
    SELECT COALESCE(o.id, n.id) AS id, o.id IS NOT NULL AS in_old, n.id IS NOT NULL AS in_new,
           CASE WHEN o.id IS NOT NULL THEN CAST(to_json(struct_pack(id := o.id, course_id := o.course_id,
                lecturer_id := o.lecturer_id, start_dt := o.start_dt, end_dt := o.end_dt,
                course_days := o.course_days)) AS VARCHAR) END AS before_json,
           CASE WHEN n.id IS NOT NULL THEN CAST(to_json(struct_pack(id := n.id, course_id := n.course_id,
                lecturer_id := n.lecturer_id, start_dt := n.start_dt, end_dt := n.end_dt,
                course_days := n.course_days)) AS VARCHAR) END AS after_json,
           o.course_id IS NOT DISTINCT FROM n.course_id AND o.lecturer_id IS NOT DISTINCT FROM n.lecturer_id
           AND o.start_dt IS NOT DISTINCT FROM n.start_dt AND o.end_dt IS NOT DISTINCT FROM n.end_dt
           AND o.course_days IS NOT DISTINCT FROM n.course_days AS same
    FROM course_schedule o FULL OUTER JOIN live n ON o.id = n.id
)
SELECT id, CASE WHEN NOT in_old THEN 'c' WHEN NOT in_new THEN 'd' ELSE 'u' END AS op,
       before_json, after_json
FROM pairs WHERE NOT (in_old AND in_new AND same)
