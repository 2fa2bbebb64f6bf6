-- Applicant details through the worker's HR row.
SELECT w.system_key, w.internal_profile_id, a.first_name AS candidate_first_name,
       a.last_name AS candidate_last_name, a.personal_email
FROM worker_profile w
LEFT JOIN hr_worker h ON h.freelancer_id = w.freelancer_id
LEFT JOIN hr_applicant a ON a.internal_profile_id = h.internal_profile_id
