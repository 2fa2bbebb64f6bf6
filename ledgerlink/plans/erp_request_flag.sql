-- Freelancers with at least one portal log row of type supplier_request.
SELECT DISTINCT freelancer_id, 1 AS is_erp_requested
FROM portal_log
WHERE log_type = 'supplier_request' AND freelancer_id IS NOT NULL
