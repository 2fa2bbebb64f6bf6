-- Freelancers with at least one portal log row of type document.
SELECT DISTINCT freelancer_id, 1 AS are_compliance_docs_submitted
FROM portal_log
WHERE log_type = 'document' AND freelancer_id IS NOT NULL
