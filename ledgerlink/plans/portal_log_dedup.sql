-- One copy of each portal log row.
SELECT DISTINCT log_id, log_type, freelancer_id, created_date, updated_date, is_accepted,
       is_deleted, erp_supplier_id, message, ingested_at
FROM portal_log
