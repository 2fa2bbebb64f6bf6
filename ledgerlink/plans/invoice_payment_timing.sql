-- Days from portal invoice date to ERP receipt, due date and payment.
WITH
r AS (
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
    SELECT x.erp_invoice_number, x.portal_invoice_id, x.erp_technical_invoice_id, x.freelancer_id,
           x.mapped_supplier_id, x.erp_actual_supplier_id, x.supplier_sync_date, x.supplier_last_update,
           x.invoice_code AS erp_invoice_code, x.status_id AS portal_status_id,
           x.status_code AS erp_status_code, d.label AS erp_status_label, x.rejection_reason,
           x.total_amount_excl_tax AS amount_net, x.total_amount_incl_tax AS amount_gross,
           x.currency_id AS currency, x.invoice_date AS portal_invoice_date,
           x.created_date AS portal_created_date, x.received_date AS erp_received_date,
           x.due_date AS erp_due_date, x.payment_date AS erp_payment_date, x.is_draft,
           x.active AS is_erp_record_active
    FROM x
    LEFT JOIN code_lookup d ON d.tdesc_name = 't_ord_invoice' AND d.code = x.status_code
)
SELECT portal_invoice_id, erp_invoice_code,
       CAST(date_diff('day', CAST(portal_invoice_date AS DATE), CAST(erp_received_date AS DATE)) AS INTEGER) AS days_to_receipt,
       CAST(date_diff('day', CAST(portal_invoice_date AS DATE), CAST(erp_due_date AS DATE)) AS INTEGER) AS days_to_due,
       CAST(date_diff('day', CAST(portal_invoice_date AS DATE), CAST(erp_payment_date AS DATE)) AS INTEGER) AS days_to_payment,
       CASE WHEN erp_payment_date IS NULL OR erp_due_date IS NULL THEN NULL
            WHEN CAST(erp_payment_date AS DATE) > CAST(erp_due_date AS DATE) THEN 1 ELSE 0 END AS paid_late
FROM r WHERE erp_received_date IS NOT NULL
