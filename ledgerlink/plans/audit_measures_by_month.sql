-- Invoices per business unit and month: found in the ERP, paid, this year so far, last year.
WITH unit AS (
    SELECT freelancer_id, upper(trim(business_unit)) AS unit FROM worker_profile
    QUALIFY row_number() OVER (PARTITION BY freelancer_id ORDER BY active_end_time DESC NULLS LAST, system_key DESC) = 1
),
m AS (SELECT freelancer_id, max(erp_supplier_id) AS supplier_id FROM portal_log WHERE log_type = 'erp_supplier' GROUP BY ALL),
numbered AS (
    SELECT *, row_number() OVER () AS row_no, date_trunc('month', coalesce(invoice_date, created_date))::DATE AS month
    FROM portal_invoice WHERE is_draft IS DISTINCT FROM 1
),
entered AS (
    SELECT p.row_no, p.month, u.unit, coalesce(bool_or(h.active = 1), false) AS found,
           coalesce(bool_or((h.active = 1 OR h.invoice_id IS NULL) AND h.payment_date IS NOT NULL), false) AS paid
    FROM numbered p LEFT JOIN unit u USING (freelancer_id) LEFT JOIN m USING (freelancer_id)
    LEFT JOIN erp_invoice_history h ON h.supplier_invoice_number = p.erp_invoice_number AND h.supplier_id = m.supplier_id
    GROUP BY ALL
),
months AS (
    SELECT unit, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM entered GROUP BY unit
),
measured AS (
    SELECT a.unit, a.month, count(e.row_no) AS n, count(*) FILTER (e.found) AS found, count(*) FILTER (e.paid) AS paid
    FROM months a LEFT JOIN entered e ON e.month = a.month AND e.unit IS NOT DISTINCT FROM a.unit GROUP BY ALL
)
SELECT a.unit AS business_unit, a.month, a.n AS invoices, a.found AS matched_invoices, a.paid AS paid_invoices,
       a.found / nullif(a.n, 0) AS matched_share, a.paid / nullif(a.n, 0) AS paid_share,
       sum(b.n) FILTER (year(b.month) = year(a.month))::BIGINT AS invoices_to_date,
       sum(b.found) FILTER (year(b.month) = year(a.month))::BIGINT AS matched_to_date,
       coalesce(sum(b.n) FILTER (b.month = a.month - INTERVAL 1 YEAR), 0)::BIGINT AS invoices_last_year
FROM measured a JOIN measured b ON a.unit IS NOT DISTINCT FROM b.unit AND b.month <= a.month
GROUP BY ALL
