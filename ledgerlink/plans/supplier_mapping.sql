-- Highest supplier id and latest sync dates per freelancer, NULL freelancer its own group.
SELECT freelancer_id, max(erp_supplier_id) AS supplier_id, max(created_date) AS erp_created_date,
       max(updated_date) AS erp_updated_date
FROM portal_log
WHERE log_type = 'erp_supplier'
GROUP BY freelancer_id
