-- Attended dates per schedule with month start and Sunday-based week.
SELECT schedule_id, attend_dt, CAST(date_trunc('month', attend_dt) AS DATE) AS month_start,
       CAST(strftime(attend_dt, '%U') AS INTEGER) AS sunday_week
FROM (SELECT DISTINCT schedule_id, attend_dt FROM course_attendance
      WHERE schedule_id IS NOT NULL AND attend_dt IS NOT NULL)
