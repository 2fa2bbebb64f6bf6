-- Each ERP invoice's version in force on 2025-01-01 00:00:00.
SELECT invoice_id, history_id, status_code, valid_from, active
FROM (
    SELECT *, row_number() OVER (PARTITION BY invoice_id
                                 ORDER BY valid_from DESC, version_no DESC, history_id DESC) AS rn
    FROM erp_invoice_history
    WHERE invoice_id IS NOT NULL AND valid_from <= TIMESTAMP '2025-01-01 00:00:00'
) r
WHERE rn = 1
