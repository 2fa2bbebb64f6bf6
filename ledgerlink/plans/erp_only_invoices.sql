-- ERP invoices with an active version that no portal invoice reaches.
WITH
m AS (
    SELECT freelancer_id, max(erp_supplier_id) AS supplier_id
    FROM portal_log WHERE log_type = 'erp_supplier' GROUP BY freelancer_id
),
l AS (
    SELECT p.portal_invoice_id, p.freelancer_id, p.erp_invoice_number, m.supplier_id AS mapped_supplier_id
    FROM portal_invoice p LEFT JOIN m ON m.freelancer_id = p.freelancer_id
),
g AS (
    SELECT supplier_id, supplier_invoice_number,
           count(CASE WHEN active = 1 THEN 1 END) AS active_versions, max(received_date) AS last_received_date
    FROM erp_invoice_history WHERE supplier_invoice_number IS NOT NULL
    GROUP BY supplier_id, supplier_invoice_number
)
SELECT g.supplier_id, g.supplier_invoice_number, g.active_versions, g.last_received_date
FROM g
WHERE g.active_versions >= 1
  AND NOT EXISTS (SELECT 1 FROM l WHERE l.erp_invoice_number = g.supplier_invoice_number
                                    AND l.mapped_supplier_id = g.supplier_id)
