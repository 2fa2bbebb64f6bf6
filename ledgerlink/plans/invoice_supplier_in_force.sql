-- The supplier id logged last before each invoice's date, searched invoice by invoice.
WITH suppliers AS (
    SELECT DISTINCT freelancer_id, erp_supplier_id, created_date, log_id
    FROM portal_log WHERE log_type = 'erp_supplier' AND erp_supplier_id IS NOT NULL
), mapped AS (
    SELECT freelancer_id, max(erp_supplier_id) AS supplier_id FROM suppliers GROUP BY freelancer_id
), found AS (
    SELECT i.portal_invoice_id, i.erp_invoice_number, m.supplier_id AS mapped, (
        SELECT arg_max({'id': s.erp_supplier_id, 'since': s.created_date}, (s.created_date, s.log_id)) FROM suppliers s
        WHERE s.freelancer_id = i.freelancer_id AND s.created_date <= coalesce(i.invoice_date, i.created_date)
    ) AS held
    FROM portal_invoice i LEFT JOIN mapped m USING (freelancer_id)
), versions AS (
    SELECT supplier_invoice_number AS number, supplier_id, count(*) AS n FROM erp_invoice_history GROUP BY ALL
)
SELECT f.portal_invoice_id, f.held.id AS in_force_supplier_id, f.held.since AS in_force_since, f.mapped AS mapped_supplier_id,
    coalesce(a.n, 0) AS in_force_versions, coalesce(b.n, 0) AS mapped_versions
FROM found f
LEFT JOIN versions a ON a.number = f.erp_invoice_number AND a.supplier_id = f.held.id
LEFT JOIN versions b ON b.number = f.erp_invoice_number AND b.supplier_id = f.mapped
