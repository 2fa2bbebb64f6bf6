-- Each configured hub against the business unit dimension.
WITH hubs(business_unit_code) AS (
    VALUES ('EU_CZ'), ('EU_PL'), ('EU_TR'), ('EU_HR'), ('EU_FR'), ('EU_CH'), ('EU_GR'), ('EU_UK'),
           ('LATAM_BR'), ('LATAM_BR_CUR'), ('LATAM_BR_RIO'), ('APAC_CN'), ('APAC_WHN'),
           ('APAC_SGP'), ('APAC_MY'), ('APAC_VN'), ('APAC_JPN'), ('APAC_THAI')
),
c AS (
    SELECT h.business_unit_code,
           CAST(count(b.business_unit_code) AS BIGINT) AS unit_rows,
           CAST(count(CASE WHEN b.is_active_entity = 1 THEN 1 END) AS BIGINT) AS active_rows
    FROM hubs h LEFT JOIN business_unit b ON b.business_unit_code = h.business_unit_code
    GROUP BY h.business_unit_code
)
SELECT business_unit_code, unit_rows, active_rows,
       CASE WHEN unit_rows = 0 THEN 'missing' WHEN active_rows = 0 THEN 'inactive'
            WHEN unit_rows > 1 THEN 'duplicate' ELSE 'ok' END AS status
FROM c
