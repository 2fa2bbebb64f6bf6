-- Amounts, currency, dates and validity flags of each matched invoice row.
WITH m AS (
    SELECT freelancer_id, max(erp_supplier_id) AS supplier_id, max(created_date) AS c,
           max(updated_date) AS u
    FROM portal_log WHERE log_type = 'erp_supplier' GROUP BY freelancer_id
),
x AS (
    SELECT p.*, m.supplier_id AS mapped_supplier_id, m.c AS supplier_sync_date,
           m.u AS supplier_last_update, h.history_id, h.invoice_id, h.supplier_id AS erp_actual_supplier_id,
           h.invoice_code, h.status_code, h.rejection_reason, h.total_amount_excl_tax,
           h.total_amount_incl_tax, h.currency_id, h.received_date, h.due_date, h.payment_date, h.active
    FROM portal_invoice p
    LEFT JOIN m ON m.freelancer_id = p.freelancer_id
    LEFT JOIN erp_invoice_history h ON h.supplier_invoice_number = p.erp_invoice_number
                                   AND h.supplier_id = m.supplier_id
    WHERE h.active = 1 OR h.invoice_id IS NULL
)
SELECT portal_invoice_id, history_id, total_amount_excl_tax AS amount_net,
       total_amount_incl_tax AS amount_gross, currency_id AS currency,
       invoice_date AS portal_invoice_date, created_date AS portal_created_date,
       received_date AS erp_received_date, due_date AS erp_due_date,
       payment_date AS erp_payment_date, is_draft, active AS is_erp_record_active
FROM x
