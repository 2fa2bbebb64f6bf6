-- ERP invoice status codes and labels, repeats kept.
SELECT code AS status_code, label AS status_description
FROM code_lookup
WHERE tdesc_name = 't_ord_invoice'
