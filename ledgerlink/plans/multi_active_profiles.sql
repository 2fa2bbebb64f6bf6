-- Freelancers with two or more active profile versions.
SELECT freelancer_id, count(*) AS active_versions, list_sort(list(system_key)) AS system_keys
FROM worker_profile
WHERE is_active = 1 AND freelancer_id IS NOT NULL
GROUP BY freelancer_id
HAVING count(*) >= 2
