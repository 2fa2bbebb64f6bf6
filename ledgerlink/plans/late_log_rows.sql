-- Distinct log rows ingested more than 24 hours after their event, with whole hours of lag.
SELECT DISTINCT log_id, log_type, freelancer_id, created_date, ingested_at,
       CAST((epoch_us(ingested_at) - epoch_us(created_date)) // 3600000000 AS BIGINT) AS lag_hours
FROM portal_log
WHERE ingested_at > created_date + INTERVAL 24 HOUR
