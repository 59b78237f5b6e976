-- Semester label per enrollment: academic year, '_S', semester number.
SELECT id, academic_year, semester, academic_year || '_S' || CAST(semester AS VARCHAR) AS semester_id
FROM enrollment
