-- Opening balance, received, paid and closing balance per currency and calendar month.
WITH invoices AS (
    SELECT * FROM erp_invoice_history WHERE invoice_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY version_no DESC, valid_from DESC, history_id DESC) = 1
),
moves AS (
    SELECT currency_id, date_trunc('month', received_date)::DATE AS month, total_amount_incl_tax AS received, 0 AS paid
    FROM invoices WHERE status_code NOT IN ('90', '95') AND received_date IS NOT NULL
    UNION ALL
    SELECT currency_id, date_trunc('month', payment_date)::DATE, 0, total_amount_incl_tax
    FROM invoices WHERE status_code NOT IN ('90', '95') AND payment_date IS NOT NULL
),
calendar AS (
    SELECT currency_id, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM moves GROUP BY currency_id
)
SELECT c.currency_id, c.month,
       coalesce(sum(m.received - m.paid) FILTER (m.month < c.month), 0)::DECIMAL(28, 2) AS opening,
       coalesce(sum(m.received) FILTER (m.month = c.month), 0)::DECIMAL(28, 2) AS received,
       coalesce(sum(m.paid) FILTER (m.month = c.month), 0)::DECIMAL(28, 2) AS paid,
       sum(m.received - m.paid)::DECIMAL(28, 2) AS closing
FROM calendar c JOIN moves m ON m.currency_id IS NOT DISTINCT FROM c.currency_id AND m.month <= c.month
GROUP BY c.currency_id, c.month
