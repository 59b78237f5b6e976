-- Planned sessions (dates in range on listed weekdays) against sessions anyone attended.
WITH codes AS (
    SELECT id, start_dt, end_dt,
           list_transform(list_filter(list_transform(string_split(course_days, ','), lambda x: trim(x)),
                                      lambda x: regexp_full_match(x, '[0-9]+') AND TRY_CAST(x AS INTEGER) BETWEEN 1 AND 7),
                          lambda x: CAST(x AS INTEGER)) AS listed
    FROM course_schedule
),
planned AS (
    SELECT id AS schedule_id, CAST(d AS DATE) AS session_dt
    FROM codes, UNNEST(generate_series(CAST(start_dt AS TIMESTAMP), CAST(end_dt AS TIMESTAMP), INTERVAL 1 DAY)) AS t(d)
    WHERE start_dt IS NOT NULL AND end_dt IS NOT NULL AND start_dt <= end_dt
      AND list_contains(listed, dayofweek(CAST(d AS DATE)) + 1)
),
attended AS (
    SELECT DISTINCT schedule_id, attend_dt AS session_dt FROM course_attendance
    WHERE schedule_id IS NOT NULL AND attend_dt IS NOT NULL
),
per AS (
    SELECT COALESCE(p.schedule_id, a.schedule_id) AS schedule_id,
           COUNT(p.session_dt) AS planned_sessions,
           COUNT(CASE WHEN p.session_dt IS NOT NULL AND a.session_dt IS NOT NULL THEN 1 END) AS held_sessions,
           COUNT(CASE WHEN p.session_dt IS NULL THEN 1 END) AS off_plan_dates
    FROM planned p FULL OUTER JOIN attended a
      ON p.schedule_id = a.schedule_id AND p.session_dt = a.session_dt
    GROUP BY 1
)
SELECT s.id AS schedule_id, COALESCE(planned_sessions, 0) AS planned_sessions,
       COALESCE(held_sessions, 0) AS held_sessions,
       COALESCE(planned_sessions, 0) - COALESCE(held_sessions, 0) AS missed_sessions,
       COALESCE(off_plan_dates, 0) AS off_plan_dates,
       CASE WHEN COALESCE(planned_sessions, 0) > 0
            THEN held_sessions::DOUBLE / planned_sessions::DOUBLE * 100.0 END AS coverage_pct
FROM course_schedule s LEFT JOIN per ON per.schedule_id = s.id
