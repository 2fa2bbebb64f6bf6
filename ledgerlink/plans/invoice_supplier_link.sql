-- Each portal invoice with its mapped supplier and sync dates.
WITH m AS (
    SELECT freelancer_id, max(erp_supplier_id) AS supplier_id, max(created_date) AS c,
           max(updated_date) AS u
    FROM portal_log WHERE log_type = 'erp_supplier' GROUP BY freelancer_id
)
SELECT p.portal_invoice_id, p.freelancer_id, m.supplier_id AS mapped_supplier_id,
       m.c AS supplier_sync_date, m.u AS supplier_last_update
FROM portal_invoice p
LEFT JOIN m ON m.freelancer_id = p.freelancer_id
