-- Geography of each profile row's unit; unmatched rows once with NULLs.
SELECT w.system_key, w.business_unit, g.country_code, g.country_name, g.region
FROM worker_profile w
LEFT JOIN business_unit g ON g.business_unit_code = w.business_unit
