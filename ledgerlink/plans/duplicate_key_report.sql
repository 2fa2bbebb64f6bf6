-- Natural keys occurring more than once where jobs assume them unique.
SELECT 'hr_worker' AS table_name, CAST(freelancer_id AS VARCHAR) AS key_value, count(*) AS row_count
FROM hr_worker WHERE freelancer_id IS NOT NULL GROUP BY freelancer_id HAVING count(*) > 1
UNION ALL
SELECT 'hr_applicant', CAST(internal_profile_id AS VARCHAR), count(*)
FROM hr_applicant WHERE internal_profile_id IS NOT NULL GROUP BY internal_profile_id HAVING count(*) > 1
UNION ALL
SELECT 'business_unit', business_unit_code, count(*)
FROM business_unit WHERE business_unit_code IS NOT NULL GROUP BY business_unit_code HAVING count(*) > 1
UNION ALL
SELECT 'code_lookup', tdesc_name || ':' || code, count(*)
FROM code_lookup WHERE tdesc_name IS NOT NULL AND code IS NOT NULL
GROUP BY tdesc_name, code HAVING count(*) > 1
UNION ALL
SELECT 'portal_log', CAST(log_id AS VARCHAR), count(*)
FROM portal_log WHERE log_id IS NOT NULL GROUP BY log_id HAVING count(*) > 1
