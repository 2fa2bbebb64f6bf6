-- Freelancers with at least one portal log row of type corporate_info.
SELECT DISTINCT freelancer_id, 1 AS is_corporate_entity_registered
FROM portal_log
WHERE log_type = 'corporate_info' AND freelancer_id IS NOT NULL
