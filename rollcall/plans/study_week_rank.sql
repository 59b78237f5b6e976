-- Study-week numbers per schedule: dense rank of (month start, Sunday week).
WITH cal AS (
    SELECT schedule_id, attend_dt, CAST(date_trunc('month', attend_dt) AS DATE) AS month_start,
           CAST(strftime(attend_dt, '%U') AS INTEGER) AS sunday_week
    FROM (SELECT DISTINCT schedule_id, attend_dt FROM course_attendance
          WHERE schedule_id IS NOT NULL AND attend_dt IS NOT NULL)
)
SELECT schedule_id, attend_dt, month_start, sunday_week,
       CAST(DENSE_RANK() OVER (PARTITION BY schedule_id ORDER BY month_start, sunday_week) AS INTEGER)
           AS week_number
FROM cal
