-- Invoices whose reconciliation differs between what had arrived before 2026 and everything.
WITH runs AS (SELECT unnest([0, 1]) AS run),
m AS (
    SELECT run, freelancer_id, max(erp_supplier_id) AS supplier_id, max(created_date) AS synced, max(updated_date) AS updated
    FROM portal_log JOIN runs ON run = 1 OR ingested_at < TIMESTAMP '2026-01-01'
    WHERE log_type = 'erp_supplier' GROUP BY ALL
),
h AS (SELECT * FROM erp_invoice_history JOIN runs ON run = 1 OR valid_from < TIMESTAMP '2026-01-01'),
p AS (SELECT * FROM portal_invoice JOIN runs ON run = 1 OR created_date < TIMESTAMP '2026-01-01'),
reconciled AS (
    SELECT p.run, p.portal_invoice_id, hash(p.erp_invoice_number, p.erp_technical_invoice_id, p.freelancer_id, p.status_id,
               p.invoice_date, p.created_date, p.is_draft, m.supplier_id, m.synced, m.updated, h.supplier_id, h.invoice_code,
               h.status_code, c.label, h.rejection_reason, h.total_amount_excl_tax, h.total_amount_incl_tax, h.currency_id,
               h.received_date, h.due_date, h.payment_date, h.active) AS content
    FROM p LEFT JOIN m ON m.run = p.run AND m.freelancer_id = p.freelancer_id
    LEFT JOIN h ON h.run = p.run AND h.supplier_invoice_number = p.erp_invoice_number AND h.supplier_id = m.supplier_id
    LEFT JOIN code_lookup c ON c.tdesc_name = 't_ord_invoice' AND c.code = h.status_code
    WHERE h.active = 1 OR h.invoice_id IS NULL
),
sides AS (
    SELECT portal_invoice_id, list(content ORDER BY content) FILTER (run = 0) AS old, list(content ORDER BY content) FILTER (run = 1) AS new
    FROM reconciled GROUP BY portal_invoice_id
)
SELECT portal_invoice_id, CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change,
       coalesce(len(old), 0) AS rows_before, coalesce(len(new), 0) AS rows_now
FROM sides WHERE old IS DISTINCT FROM new
