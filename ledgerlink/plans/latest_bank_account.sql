-- Most recent live invoicing bank account per freelancer with a known system and HR row.
SELECT freelancer_id, bank_information_id, account_purpose, bank_name, bic, iban, banking_system
FROM (
    SELECT r.freelancer_id, b.bank_information_id, t.label AS account_purpose,
           b.label AS bank_name, b.bic, b.iban, s.label AS banking_system,
           row_number() OVER (PARTITION BY r.freelancer_id ORDER BY b.bank_information_id DESC) AS rn
    FROM bank_account b
    JOIN code_lookup t ON t.tdesc_name = 'bank_account_type'
                      AND t.code = CAST(b.bank_information_type_id AS VARCHAR)
    JOIN code_lookup s ON s.tdesc_name = 'banking_system'
                      AND s.code = CAST(b.bank_information_system_id AS VARCHAR)
    JOIN internal_record r ON r.internal_record_id = b.internal_record_id
    WHERE (b.is_disabled IS NULL OR b.is_disabled = 0)
      AND t.label = 'Invoices'
      AND r.freelancer_id IS NOT NULL
      AND r.freelancer_id IN (SELECT freelancer_id FROM hr_worker)
) ranked
WHERE rn = 1
