-- Live courses: newest version per id, unless it is a delete.
SELECT id, name, cdc_ts, seq
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY cdc_ts DESC, seq DESC) AS rn
      FROM course_changelog)
WHERE rn = 1 AND op <> 'd'
