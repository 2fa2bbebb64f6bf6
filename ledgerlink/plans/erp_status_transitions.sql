-- Status changes between consecutive versions of each ERP invoice.
SELECT invoice_id, version_no, from_status, status_code AS to_status, valid_from AS changed_at
FROM (
    SELECT invoice_id, version_no, valid_from, status_code,
           lag(status_code) OVER w AS from_status, row_number() OVER w AS n
    FROM erp_invoice_history
    WHERE invoice_id IS NOT NULL
    WINDOW w AS (PARTITION BY invoice_id ORDER BY version_no, valid_from, history_id)
) v
WHERE n > 1 AND from_status IS DISTINCT FROM status_code
