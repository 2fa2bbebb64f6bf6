-- Days from a freelancer's first supplier request to the first ERP supplier sync.
SELECT freelancer_id, first_request_date, first_sync_date,
       CAST(date_diff('day', CAST(first_request_date AS DATE), CAST(first_sync_date AS DATE)) AS INTEGER) AS lag_days
FROM (
    SELECT freelancer_id,
           min(CASE WHEN log_type = 'supplier_request' THEN created_date END) AS first_request_date,
           min(CASE WHEN log_type = 'erp_supplier' THEN created_date END) AS first_sync_date
    FROM portal_log
    WHERE freelancer_id IS NOT NULL AND log_type IN ('supplier_request', 'erp_supplier')
    GROUP BY freelancer_id
) f
WHERE first_request_date IS NOT NULL
