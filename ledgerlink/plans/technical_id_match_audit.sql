-- Ledger rows found by an invoice's technical id beside those found by its number.
WITH mapped AS (
    SELECT freelancer_id, max(erp_supplier_id) AS supplier_id
    FROM portal_log WHERE log_type = 'erp_supplier' GROUP BY freelancer_id
),
pairs AS (
    SELECT p.portal_invoice_id, p.erp_technical_invoice_id, h.history_id,
           coalesce(h.invoice_id = p.erp_technical_invoice_id, false) AS by_id,
           coalesce(h.supplier_invoice_number = p.erp_invoice_number, false) AS same_number,
           coalesce(h.supplier_id = m.supplier_id, false) AS same_supplier
    FROM portal_invoice p LEFT JOIN mapped m ON m.freelancer_id = p.freelancer_id
    LEFT JOIN erp_invoice_history h ON h.invoice_id = p.erp_technical_invoice_id
        OR (h.supplier_invoice_number = p.erp_invoice_number AND h.supplier_id = m.supplier_id)
    WHERE p.erp_technical_invoice_id IS NOT NULL
),
counts AS (
    SELECT portal_invoice_id, erp_technical_invoice_id,
           count(*) FILTER (by_id) AS id_versions, count(*) FILTER (same_number AND same_supplier) AS number_versions,
           count(*) FILTER (by_id AND same_number AND same_supplier) AS both_ways,
           count(*) FILTER (by_id AND same_number) AS numbers, count(*) FILTER (by_id AND same_supplier) AS suppliers
    FROM pairs GROUP BY ALL
)
SELECT portal_invoice_id, erp_technical_invoice_id, id_versions, number_versions,
       CASE WHEN both_ways > 0 THEN 'agree' WHEN id_versions > 0 AND number_versions > 0 THEN 'conflict'
            WHEN id_versions > 0 THEN 'recovered' WHEN number_versions > 0 THEN 'number_only' ELSE 'missing' END AS outcome,
       (id_versions > 0 AND numbers = 0)::INT AS number_differs, (id_versions > 0 AND suppliers = 0)::INT AS supplier_differs
FROM counts
