-- Profile versions valid on 2025-01-01 00:00:00; a NULL end is open.
SELECT system_key, freelancer_id, active_start_time, active_end_time, business_unit, agreement_type
FROM worker_profile
WHERE active_start_time <= TIMESTAMP '2025-01-01 00:00:00'
  AND (active_end_time IS NULL OR active_end_time > TIMESTAMP '2025-01-01 00:00:00')
