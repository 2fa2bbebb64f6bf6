-- Attribute changes between consecutive profile versions (by start time, then system key).
WITH v AS (
    SELECT freelancer_id, system_key, active_start_time,
           business_unit, agreement_type, engagement_status, worker_type, employed_by,
           lag(business_unit) OVER w AS p_bu, lag(agreement_type) OVER w AS p_ag,
           lag(engagement_status) OVER w AS p_es, lag(worker_type) OVER w AS p_wt,
           lag(employed_by) OVER w AS p_eb,
           row_number() OVER w AS n
    FROM worker_profile
    WHERE freelancer_id IS NOT NULL
    WINDOW w AS (PARTITION BY freelancer_id ORDER BY active_start_time, system_key)
)
SELECT freelancer_id, system_key, active_start_time, 'business_unit' AS attribute, p_bu AS old_value, business_unit AS new_value
FROM v WHERE n > 1 AND p_bu IS DISTINCT FROM business_unit
UNION ALL
SELECT freelancer_id, system_key, active_start_time, 'agreement_type', p_ag, agreement_type
FROM v WHERE n > 1 AND p_ag IS DISTINCT FROM agreement_type
UNION ALL
SELECT freelancer_id, system_key, active_start_time, 'engagement_status', p_es, engagement_status
FROM v WHERE n > 1 AND p_es IS DISTINCT FROM engagement_status
UNION ALL
SELECT freelancer_id, system_key, active_start_time, 'worker_type', p_wt, worker_type
FROM v WHERE n > 1 AND p_wt IS DISTINCT FROM worker_type
UNION ALL
SELECT freelancer_id, system_key, active_start_time, 'employed_by', p_eb, employed_by
FROM v WHERE n > 1 AND p_eb IS DISTINCT FROM employed_by
