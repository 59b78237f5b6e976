-- One row per comma-separated weekday element with its 1-based position.
SELECT id AS schedule_id, CAST(pos AS INTEGER) AS position, element
FROM (SELECT id, UNNEST(string_split(course_days, ',')) AS element,
             UNNEST(generate_series(1, len(string_split(course_days, ',')))) AS pos
      FROM course_schedule WHERE course_days IS NOT NULL)
UNION ALL
SELECT id, NULL, NULL FROM course_schedule WHERE course_days IS NULL
