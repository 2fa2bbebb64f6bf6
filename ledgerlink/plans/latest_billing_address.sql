-- Most recent invoicing address per freelancer with known city and country and an HR row.
SELECT freelancer_id, address_id, address_type, address_line, zip_code, city, country
FROM (
    SELECT r.freelancer_id, a.address_id, t.label AS address_type, a.street_line AS address_line,
           a.zip_code, ci.label AS city, co.label AS country,
           row_number() OVER (PARTITION BY r.freelancer_id ORDER BY a.address_id DESC) AS rn
    FROM address a
    JOIN code_lookup t ON t.tdesc_name = 'address_type' AND t.code = CAST(a.address_type_id AS VARCHAR)
    JOIN code_lookup ci ON ci.tdesc_name = 'city' AND ci.code = CAST(a.city_id AS VARCHAR)
    JOIN code_lookup co ON co.tdesc_name = 'country' AND co.code = CAST(a.country_id AS VARCHAR)
    JOIN internal_record r ON r.internal_record_id = a.internal_record_id
    WHERE t.label = 'Invoicing'
      AND r.freelancer_id IS NOT NULL
      AND r.freelancer_id IN (SELECT freelancer_id FROM hr_worker)
) ranked
WHERE rn = 1
