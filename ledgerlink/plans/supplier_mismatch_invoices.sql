-- Unmatched portal invoices booked in the ERP under another supplier id of the freelancer.
WITH
m AS (
    SELECT freelancer_id, max(erp_supplier_id) AS supplier_id
    FROM portal_log WHERE log_type = 'erp_supplier' GROUP BY freelancer_id
),
l AS (
    SELECT p.portal_invoice_id, p.freelancer_id, p.erp_invoice_number, m.supplier_id AS mapped_supplier_id
    FROM portal_invoice p LEFT JOIN m ON m.freelancer_id = p.freelancer_id
),
cand AS (
    SELECT * FROM l
    WHERE NOT EXISTS (SELECT 1 FROM erp_invoice_history h
                      WHERE h.supplier_invoice_number = l.erp_invoice_number
                        AND h.supplier_id = l.mapped_supplier_id)
),
s AS (
    SELECT DISTINCT freelancer_id, erp_supplier_id FROM portal_log
    WHERE log_type = 'erp_supplier' AND freelancer_id IS NOT NULL AND erp_supplier_id IS NOT NULL
)
SELECT cand.portal_invoice_id, cand.mapped_supplier_id, s.erp_supplier_id AS booked_supplier_id,
       count(*) AS versions
FROM cand
JOIN s ON s.freelancer_id = cand.freelancer_id AND s.erp_supplier_id <> cand.mapped_supplier_id
JOIN erp_invoice_history h ON h.supplier_id = s.erp_supplier_id
                          AND h.supplier_invoice_number = cand.erp_invoice_number
GROUP BY cand.portal_invoice_id, cand.mapped_supplier_id, s.erp_supplier_id
