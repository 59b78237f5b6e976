-- The clustered copy holds exactly the attendance rows, repeats included.
SELECT id, student_id, schedule_id, attend_dt FROM course_attendance
