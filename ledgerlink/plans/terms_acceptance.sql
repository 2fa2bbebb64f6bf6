-- Ever accepted the terms, with the latest acceptance date; NULL freelancer is a group.
SELECT freelancer_id, 1 AS is_tos_accepted, max(created_date) AS tos_acceptance_date
FROM portal_log
WHERE log_type = 'terms_of_service' AND is_accepted = 1
GROUP BY freelancer_id
