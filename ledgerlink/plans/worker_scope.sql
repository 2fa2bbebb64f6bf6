-- In-scope profile rows, once per matching active hub unit row.
SELECT w.system_key, w.freelancer_id, w.business_unit, w.is_active, w.worker_type,
       w.engagement_status, w.employed_by, w.agreement_type
FROM worker_profile w
JOIN business_unit g ON g.business_unit_code = w.business_unit AND g.is_active_entity = 1
WHERE w.employed_by <> 'INTERNAL_SELF_EMP'
  AND w.is_active = 1
  AND w.worker_type = 'Consultant'
  AND w.engagement_status IN ('Active', 'Offboarding', 'Recruited')
  AND w.business_unit IN ('EU_CZ', 'EU_PL', 'EU_TR', 'EU_HR', 'EU_FR', 'EU_CH', 'EU_GR', 'EU_UK',
                          'LATAM_BR', 'LATAM_BR_CUR', 'LATAM_BR_RIO', 'APAC_CN', 'APAC_WHN',
                          'APAC_SGP', 'APAC_MY', 'APAC_VN', 'APAC_JPN', 'APAC_THAI')
