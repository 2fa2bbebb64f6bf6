-- Freelancers with at least one portal log row of type timesheet.
SELECT DISTINCT freelancer_id, 1 AS is_activity_logged
FROM portal_log
WHERE log_type = 'timesheet' AND freelancer_id IS NOT NULL
