-- Portal invoices matched to ERP versions ignoring case and trailing spaces.
WITH
m AS (
    SELECT freelancer_id, max(erp_supplier_id) AS supplier_id
    FROM portal_log WHERE log_type = 'erp_supplier' GROUP BY freelancer_id
),
l AS (
    SELECT p.portal_invoice_id, p.freelancer_id, p.erp_invoice_number, m.supplier_id AS mapped_supplier_id
    FROM portal_invoice p LEFT JOIN m ON m.freelancer_id = p.freelancer_id
)
SELECT l.portal_invoice_id, h.history_id, h.invoice_id, h.active AS is_erp_record_active
FROM l LEFT JOIN erp_invoice_history h
  ON lower(rtrim(h.supplier_invoice_number, ' ')) = lower(rtrim(l.erp_invoice_number, ' '))
 AND h.supplier_id = l.mapped_supplier_id
WHERE h.active = 1 OR h.invoice_id IS NULL
