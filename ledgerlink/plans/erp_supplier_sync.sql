-- Synced ERP suppliers with independent maxima of creation and update dates.
SELECT freelancer_id, 1 AS is_erp_synced, max(created_date) AS erp_last_created_date,
       max(updated_date) AS erp_updated_date
FROM portal_log
WHERE log_type = 'erp_supplier' AND freelancer_id IS NOT NULL
GROUP BY freelancer_id
