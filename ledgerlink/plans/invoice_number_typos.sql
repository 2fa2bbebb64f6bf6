-- Unmatched invoices and unclaimed ledger numbers of a freelancer, every pair compared.
WITH owners AS (
    SELECT DISTINCT freelancer_id, erp_supplier_id AS supplier_id FROM portal_log
    WHERE log_type = 'erp_supplier' AND freelancer_id IS NOT NULL AND erp_supplier_id IS NOT NULL
), ledgers AS (
    SELECT supplier_id, supplier_invoice_number, received_date FROM erp_invoice_history
    UNION ALL SELECT supplier_id, supplier_invoice_number, received_date FROM erp_invoice_pending
), booked AS (
    SELECT freelancer_id, supplier_id, supplier_invoice_number, lower(rtrim(supplier_invoice_number)) AS key,
        count(*) AS versions, min(received_date) AS first_received_date
    FROM ledgers JOIN owners USING (supplier_id) WHERE rtrim(supplier_invoice_number) <> '' GROUP BY ALL
), entered AS (
    SELECT freelancer_id, portal_invoice_id, erp_invoice_number, lower(rtrim(erp_invoice_number)) AS key
    FROM portal_invoice WHERE freelancer_id IS NOT NULL AND rtrim(erp_invoice_number) <> ''
)
SELECT DISTINCT e.portal_invoice_id, b.supplier_id, b.supplier_invoice_number, e.erp_invoice_number, b.versions, b.first_received_date
FROM entered e JOIN booked b USING (freelancer_id)
WHERE damerau_levenshtein(e.key, b.key) = 1
    AND NOT EXISTS (FROM booked x WHERE x.freelancer_id = e.freelancer_id AND x.key = e.key)
    AND NOT EXISTS (FROM entered x WHERE x.freelancer_id = b.freelancer_id AND x.key = b.key)
