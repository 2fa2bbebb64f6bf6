-- Current version of each ERP invoice: greatest version number, then load time, then history id.
SELECT invoice_id, history_id, version_no, supplier_id, supplier_invoice_number, status_code, active, valid_from
FROM (
    SELECT *, row_number() OVER (PARTITION BY invoice_id
                                 ORDER BY version_no DESC, valid_from DESC, history_id DESC) AS rn
    FROM erp_invoice_history
    WHERE invoice_id IS NOT NULL
) v
WHERE rn = 1
