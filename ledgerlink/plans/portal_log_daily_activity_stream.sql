-- Final daily activity: distinct log ids and distinct freelancers per day and log type.
SELECT CAST(created_date AS DATE) AS activity_date, log_type,
       count(DISTINCT log_id) AS log_rows, count(DISTINCT freelancer_id) AS freelancers
FROM portal_log
GROUP BY 1, 2
