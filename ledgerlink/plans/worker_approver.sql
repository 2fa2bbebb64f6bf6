-- Approver email and "last first" name through the worker's HR row.
SELECT w.system_key, w.approver_id, ap.email AS approver_email,
       ap.last_name || ' ' || ap.first_name AS approver_name
FROM worker_profile w
LEFT JOIN hr_worker h ON h.freelancer_id = w.freelancer_id
LEFT JOIN hr_worker ap ON ap.freelancer_id = h.approver_id
