-- Active versions of invoices booked under several ids for one freelancer.
WITH versions AS (
    SELECT 'history' AS ledger, * FROM erp_invoice_history UNION ALL SELECT 'pending', * FROM erp_invoice_pending
),
booked AS (
    SELECT DISTINCT l.freelancer_id, v.*,
           regexp_replace(upper(lower(v.supplier_invoice_number)), '[^\p{L}\p{Nd}]', '', 'g') AS bare
    FROM versions v JOIN portal_log l ON l.log_type = 'erp_supplier' AND l.erp_supplier_id = v.supplier_id
    WHERE v.active = 1 AND v.invoice_id IS NOT NULL AND l.freelancer_id IS NOT NULL
)
SELECT a.freelancer_id, a.ledger, a.history_id, a.invoice_id, a.supplier_id, a.supplier_invoice_number,
       a.total_amount_incl_tax, a.currency_id, a.payment_date, count(DISTINCT b.invoice_id) AS invoices
FROM booked a JOIN booked b ON a.freelancer_id = b.freelancer_id AND a.bare = b.bare
    AND a.total_amount_incl_tax = b.total_amount_incl_tax AND a.currency_id IS NOT DISTINCT FROM b.currency_id
WHERE a.bare <> ''
GROUP BY ALL HAVING count(DISTINCT b.invoice_id) > 1
