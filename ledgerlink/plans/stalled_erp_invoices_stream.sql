-- Versions that stayed an unsettled invoice's latest for more than 30 days.
WITH versions AS (
    SELECT *, 0 AS pending FROM erp_invoice_history UNION ALL SELECT *, 1 FROM erp_invoice_pending
), following AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY invoice_id ORDER BY valid_from, version_no, history_id, pending) AS resumed_at
    FROM versions WHERE invoice_id IS NOT NULL
)
SELECT invoice_id, valid_from AS stalled_since, resumed_at, status_code, supplier_id
FROM following
WHERE payment_date IS NULL AND status_code NOT IN ('40', '90', '95')
    AND coalesce(resumed_at, (SELECT max(valid_from) FROM versions)) - valid_from > INTERVAL 30 DAY
