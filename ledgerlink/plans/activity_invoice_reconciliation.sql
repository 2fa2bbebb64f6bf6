-- Timesheets and invoices per freelancer and month, with the first problem found.
WITH mapped AS (
    SELECT freelancer_id, max(erp_supplier_id) AS supplier_id
    FROM portal_log WHERE log_type = 'erp_supplier' GROUP BY freelancer_id
),
work AS (
    SELECT freelancer_id, date_trunc('month', created_date)::DATE AS month, count(DISTINCT log_id) AS timesheets
    FROM portal_log WHERE log_type = 'timesheet' AND freelancer_id IS NOT NULL GROUP BY ALL
),
bills AS (
    SELECT p.freelancer_id, date_trunc('month', coalesce(p.invoice_date, p.created_date))::DATE AS month,
           count(*) AS invoices,
           count(*) FILTER (EXISTS (SELECT 1 FROM erp_invoice_history h WHERE h.active = 1
               AND h.supplier_invoice_number = p.erp_invoice_number AND h.supplier_id = m.supplier_id)) AS erp_invoices
    FROM portal_invoice p LEFT JOIN mapped m USING (freelancer_id)
    WHERE p.freelancer_id IS NOT NULL AND p.is_draft IS DISTINCT FROM 1 GROUP BY ALL
),
months AS (
    SELECT freelancer_id, month, coalesce(timesheets, 0) AS timesheets, coalesce(invoices, 0) AS invoices,
           coalesce(erp_invoices, 0) AS erp_invoices
    FROM work FULL JOIN bills USING (freelancer_id, month)
)
SELECT *, CASE WHEN invoices = 0 THEN 'not_invoiced' WHEN timesheets = 0 THEN 'no_activity'
               WHEN erp_invoices < invoices THEN 'missing_in_erp' ELSE 'ok' END AS finding
FROM months
