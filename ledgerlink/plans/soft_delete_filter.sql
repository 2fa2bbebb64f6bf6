-- Live rows of the soft-deletable sources under their own NULL policies.
SELECT 'bank_account' AS source, bank_information_id AS row_id FROM bank_account
WHERE is_disabled IS NULL OR is_disabled = 0
UNION ALL
SELECT 'document_info', document_id FROM document_info WHERE is_disabled = 0
UNION ALL
SELECT 'notification', log_id FROM portal_log WHERE log_type = 'notification' AND is_deleted = 0
