-- Course names that differ only in case or white space.
WITH n AS (
    SELECT id, name, lower(regexp_replace(regexp_replace(name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS norm
    FROM course WHERE name IS NOT NULL
)
SELECT norm, COUNT(DISTINCT name) AS spellings, COUNT(DISTINCT id) AS courses,
       list_sort(list_distinct(list(name))) AS examples
FROM n GROUP BY norm HAVING COUNT(DISTINCT name) >= 2
