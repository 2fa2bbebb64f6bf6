-- Freelancers with at least one portal log row of type invoice.
SELECT DISTINCT freelancer_id, 1 AS is_invoiced
FROM portal_log
WHERE log_type = 'invoice' AND freelancer_id IS NOT NULL
