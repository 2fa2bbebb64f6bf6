-- Latest profile version per freelancer by end of validity (NULL lowest), then system key.
SELECT freelancer_id, system_key, active_end_time, is_active, agreement_type, business_unit
FROM (
    SELECT *, row_number() OVER (PARTITION BY freelancer_id
                                 ORDER BY active_end_time DESC NULLS LAST, system_key DESC) AS rn
    FROM worker_profile
) r
WHERE rn = 1
