-- Periods of activity per freelancer, apart by 90 quiet days or more.
WITH logs AS (
    SELECT DISTINCT freelancer_id, log_id, log_type, created_date FROM portal_log WHERE freelancer_id IS NOT NULL
), marked AS (
    SELECT *, created_date - lag(created_date) OVER (PARTITION BY freelancer_id ORDER BY created_date, log_id) AS quiet FROM logs
), numbered AS (
    SELECT *, sum(CASE WHEN quiet < INTERVAL 90 DAY THEN 0 ELSE 1 END)
        OVER (PARTITION BY freelancer_id ORDER BY created_date, log_id) AS session
    FROM marked
)
SELECT freelancer_id, min(created_date) AS session_start, max(created_date) AS session_end, count(*) AS log_rows,
    count(*) FILTER (log_type = 'timesheet') AS timesheets, count(*) FILTER (log_type = 'invoice') AS invoices
FROM numbered GROUP BY freelancer_id, session
