-- Approved invoices unpaid past their due date on 2026-06-30, per supplier and currency.
WITH mapped AS (
    SELECT freelancer_id, max(erp_supplier_id) AS supplier_id
    FROM portal_log WHERE log_type = 'erp_supplier' GROUP BY freelancer_id
),
versions AS (
    SELECT *, 0 AS pending FROM erp_invoice_history UNION ALL SELECT *, 1 FROM erp_invoice_pending
),
kept AS (
    SELECT * FROM versions v
    WHERE (active = 1 OR invoice_id IS NULL) AND EXISTS (
        SELECT 1 FROM portal_invoice p JOIN mapped USING (freelancer_id)
        WHERE p.erp_invoice_number = v.supplier_invoice_number AND mapped.supplier_id = v.supplier_id)
),
counted AS (
    SELECT * FROM kept
    QUALIFY invoice_id IS NULL OR row_number() OVER (
        PARTITION BY invoice_id ORDER BY version_no DESC, history_id DESC, pending DESC) = 1
)
SELECT supplier_id, currency_id, count(*) AS invoices, sum(total_amount_incl_tax)::DECIMAL(28, 2) AS gross_due,
       min(due_date)::DATE AS oldest_due_date, DATE '2026-06-30' - min(due_date)::DATE AS max_days_overdue
FROM counted
WHERE payment_date IS NULL AND due_date::DATE < DATE '2026-06-30' AND status_code IN (
    SELECT code FROM code_lookup WHERE tdesc_name = 't_ord_invoice' AND label = 'Approved')
GROUP BY supplier_id, currency_id
