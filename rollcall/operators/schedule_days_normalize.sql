-- Weekday lists cleaned into sorted distinct codes, with a status.
WITH e AS (
    SELECT id, course_days,
           list_filter(list_transform(string_split(course_days, ','), lambda x: trim(x)), lambda x: length(x) > 0) AS parts
    FROM course_schedule
),
c AS (
    SELECT id, course_days, parts,
           list_filter(parts, lambda x: regexp_full_match(x, '[0-9]+') AND TRY_CAST(x AS INTEGER) BETWEEN 1 AND 7) AS good
    FROM e
)
SELECT id, course_days,
       COALESCE(list_sort(list_distinct(list_transform(good, lambda x: CAST(x AS INTEGER)))), []::INTEGER[]) AS codes,
       CAST(COALESCE(len(parts) - len(good), 0) AS INTEGER) AS invalid,
       CASE WHEN course_days IS NULL THEN 'null'
            WHEN len(parts) = 0 THEN 'empty'
            WHEN len(parts) > len(good) THEN 'invalid' ELSE 'ok' END AS status
FROM c
