-- Freelancers (NULL included) with a notification that is not soft-deleted.
SELECT DISTINCT freelancer_id, 1 AS has_active_alerts
FROM portal_log
WHERE log_type = 'notification' AND is_deleted = 0
