-- Latest defined agreement per freelancer: greatest end time (NULL lowest), then system key.
SELECT freelancer_id, agreement_type
FROM (
    SELECT freelancer_id, agreement_type,
           row_number() OVER (PARTITION BY freelancer_id
                              ORDER BY active_end_time DESC NULLS LAST, system_key DESC) AS rn
    FROM worker_profile
    WHERE agreement_type <> 'Undefined'
) ranked
WHERE rn = 1
