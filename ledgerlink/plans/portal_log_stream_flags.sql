-- Final state of the streamed flags: the batch flags of every non-NULL freelancer in the log.
SELECT freelancer_id,
       coalesce(max(CASE WHEN log_type = 'corporate_info' THEN 1 END), 0) AS is_corporate_entity_registered,
       coalesce(max(CASE WHEN log_type = 'timesheet' THEN 1 END), 0) AS is_activity_logged,
       coalesce(max(CASE WHEN log_type = 'invoice' THEN 1 END), 0) AS is_invoiced,
       coalesce(max(CASE WHEN log_type = 'erp_supplier' THEN 1 END), 0) AS is_erp_synced,
       coalesce(max(CASE WHEN log_type = 'supplier_request' THEN 1 END), 0) AS is_erp_requested,
       coalesce(max(CASE WHEN log_type = 'experience' THEN 1 END), 0) AS is_experience_verified,
       coalesce(max(CASE WHEN log_type = 'document' THEN 1 END), 0) AS are_compliance_docs_submitted,
       coalesce(max(CASE WHEN log_type = 'terms_of_service' AND is_accepted = 1 THEN 1 END), 0) AS is_tos_accepted,
       coalesce(max(CASE WHEN log_type = 'notification' AND is_deleted = 0 THEN 1 END), 0) AS has_active_alerts,
       max(CASE WHEN log_type = 'erp_supplier' THEN created_date END) AS erp_last_created_date,
       max(CASE WHEN log_type = 'erp_supplier' THEN updated_date END) AS erp_updated_date,
       max(CASE WHEN log_type = 'terms_of_service' AND is_accepted = 1 THEN created_date END) AS tos_acceptance_date
FROM portal_log
WHERE freelancer_id IS NOT NULL
GROUP BY freelancer_id
