-- Child rows whose reference has no parent row, per reference check.
WITH
wp AS (SELECT DISTINCT freelancer_id AS k FROM worker_profile WHERE freelancer_id IS NOT NULL),
ir AS (SELECT DISTINCT internal_record_id AS k FROM internal_record WHERE internal_record_id IS NOT NULL),
hr AS (SELECT DISTINCT freelancer_id AS k FROM hr_worker WHERE freelancer_id IS NOT NULL),
checks AS (
    SELECT 'internal_record.freelancer_id' AS child, 'worker_profile.freelancer_id' AS parent,
           c.freelancer_id AS ref, p.k AS found FROM internal_record c LEFT JOIN wp p ON p.k = c.freelancer_id
    UNION ALL
    SELECT 'document_info.freelancer_id', 'worker_profile.freelancer_id', c.freelancer_id, p.k
    FROM document_info c LEFT JOIN wp p ON p.k = c.freelancer_id
    UNION ALL
    SELECT 'portal_log.freelancer_id', 'worker_profile.freelancer_id', c.freelancer_id, p.k
    FROM portal_log c LEFT JOIN wp p ON p.k = c.freelancer_id
    UNION ALL
    SELECT 'portal_invoice.freelancer_id', 'worker_profile.freelancer_id', c.freelancer_id, p.k
    FROM portal_invoice c LEFT JOIN wp p ON p.k = c.freelancer_id
    UNION ALL
    SELECT 'hr_worker.freelancer_id', 'worker_profile.freelancer_id', c.freelancer_id, p.k
    FROM hr_worker c LEFT JOIN wp p ON p.k = c.freelancer_id
    UNION ALL
    SELECT 'bank_account.internal_record_id', 'internal_record.internal_record_id', c.internal_record_id, p.k
    FROM bank_account c LEFT JOIN ir p ON p.k = c.internal_record_id
    UNION ALL
    SELECT 'address.internal_record_id', 'internal_record.internal_record_id', c.internal_record_id, p.k
    FROM address c LEFT JOIN ir p ON p.k = c.internal_record_id
    UNION ALL
    SELECT 'worker_profile.approver_id', 'hr_worker.freelancer_id', c.approver_id, p.k
    FROM worker_profile c LEFT JOIN hr p ON p.k = c.approver_id
    UNION ALL
    SELECT 'hr_worker.approver_id', 'hr_worker.freelancer_id', c.approver_id, p.k
    FROM hr_worker c LEFT JOIN hr p ON p.k = c.approver_id
)
SELECT child, parent,
       CAST(count(ref) AS BIGINT) AS child_rows,
       CAST(count(CASE WHEN ref IS NOT NULL AND found IS NULL THEN 1 END) AS BIGINT) AS orphan_rows,
       CAST(count(CASE WHEN ref IS NULL THEN 1 END) AS BIGINT) AS null_rows
FROM checks
GROUP BY child, parent
