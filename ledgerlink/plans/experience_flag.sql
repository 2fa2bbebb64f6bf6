-- Freelancers with at least one portal log row of type experience.
SELECT DISTINCT freelancer_id, 1 AS is_experience_verified
FROM portal_log
WHERE log_type = 'experience' AND freelancer_id IS NOT NULL
