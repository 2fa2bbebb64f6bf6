-- Freelance rows, and Undefined rows whose latest defined agreement is Freelance.
WITH latest AS (
    SELECT freelancer_id, agreement_type
    FROM (
        SELECT freelancer_id, agreement_type,
               row_number() OVER (PARTITION BY freelancer_id
                                  ORDER BY active_end_time DESC NULLS LAST, system_key DESC) AS rn
        FROM worker_profile WHERE agreement_type <> 'Undefined'
    ) r WHERE rn = 1
)
SELECT w.system_key, w.freelancer_id, w.agreement_type
FROM worker_profile w
LEFT JOIN latest l ON l.freelancer_id = w.freelancer_id
WHERE w.agreement_type = 'Freelance'
   OR (w.agreement_type = 'Undefined' AND l.agreement_type = 'Freelance')
