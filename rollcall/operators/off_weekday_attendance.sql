-- Attendance on a weekday its schedule does not list (1 = Sunday).
WITH codes AS (
    SELECT id, course_days,
           list_filter(list_transform(string_split(course_days, ','), lambda x: trim(x)),
                       lambda x: regexp_full_match(x, '[0-9]+') AND TRY_CAST(x AS INTEGER) BETWEEN 1 AND 7) AS listed
    FROM course_schedule
),
a AS (SELECT DISTINCT id, schedule_id, attend_dt FROM course_attendance WHERE attend_dt IS NOT NULL)
SELECT a.id, a.schedule_id, a.attend_dt, CAST(dayofweek(a.attend_dt) + 1 AS INTEGER) AS weekday, c.course_days
FROM a JOIN codes c ON a.schedule_id = c.id
WHERE len(c.listed) > 0
  AND NOT list_contains(list_transform(c.listed, lambda x: CAST(x AS INTEGER)), dayofweek(a.attend_dt) + 1)
