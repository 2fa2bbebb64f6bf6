-- Each portal invoice with its ERP match counts and outcome.
WITH
m AS (
    SELECT freelancer_id, max(erp_supplier_id) AS supplier_id
    FROM portal_log WHERE log_type = 'erp_supplier' GROUP BY freelancer_id
),
l AS (
    SELECT p.portal_invoice_id, p.freelancer_id, p.erp_invoice_number, m.supplier_id AS mapped_supplier_id
    FROM portal_invoice p LEFT JOIN m ON m.freelancer_id = p.freelancer_id
),
c AS (
    SELECT l.portal_invoice_id, l.freelancer_id, l.erp_invoice_number, l.mapped_supplier_id,
           count(h.history_id) AS matched_versions,
           count(CASE WHEN h.active = 1 THEN 1 END) AS active_versions
    FROM l LEFT JOIN erp_invoice_history h
      ON h.supplier_invoice_number = l.erp_invoice_number AND h.supplier_id = l.mapped_supplier_id
    GROUP BY l.portal_invoice_id, l.freelancer_id, l.erp_invoice_number, l.mapped_supplier_id
)
SELECT portal_invoice_id, freelancer_id, mapped_supplier_id, matched_versions, active_versions,
       CASE WHEN erp_invoice_number IS NULL THEN 'no_number'
            WHEN mapped_supplier_id IS NULL THEN 'no_supplier'
            WHEN matched_versions = 0 THEN 'unmatched'
            WHEN active_versions = 0 THEN 'inactive_only'
            WHEN active_versions = 1 THEN 'matched'
            ELSE 'multiple_active' END AS match_status
FROM c
