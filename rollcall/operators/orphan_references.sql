-- Rows whose non-null reference points at no row.
SELECT 'schedule_course' AS kind, s.id AS row_id, s.course_id AS missing_id
FROM course_schedule s
WHERE s.course_id IS NOT NULL AND s.course_id NOT IN (SELECT id FROM course WHERE id IS NOT NULL)
UNION ALL
SELECT 'enrollment_schedule', e.id, e.schedule_id FROM enrollment e
WHERE e.schedule_id IS NOT NULL AND e.schedule_id NOT IN (SELECT id FROM course_schedule WHERE id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'attendance_schedule', a.id, a.schedule_id FROM course_attendance a
WHERE a.schedule_id IS NOT NULL AND a.schedule_id NOT IN (SELECT id FROM course_schedule WHERE id IS NOT NULL)
