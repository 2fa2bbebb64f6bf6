-- Profile versions numbered from latest to oldest per freelancer.
SELECT system_key, freelancer_id, active_end_time,
       CAST(row_number() OVER (PARTITION BY freelancer_id
                               ORDER BY active_end_time DESC NULLS LAST, system_key DESC) AS INTEGER)
           AS version_rank
FROM worker_profile
