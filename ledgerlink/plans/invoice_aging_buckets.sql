-- Unpaid active ERP versions by days past due on 2026-06-30, per currency.
SELECT currency_id, bucket, count(*) AS versions, CAST(sum(total_amount_excl_tax) AS DECIMAL(28,2)) AS net_total
FROM (
    SELECT currency_id, total_amount_excl_tax,
           CASE WHEN d <= 0 THEN 'not_due' WHEN d <= 30 THEN '1-30' WHEN d <= 60 THEN '31-60'
                WHEN d <= 90 THEN '61-90' ELSE 'over_90' END AS bucket
    FROM (
        SELECT currency_id, total_amount_excl_tax,
               date_diff('day', CAST(due_date AS DATE), DATE '2026-06-30') AS d
        FROM erp_invoice_history
        WHERE active = 1 AND payment_date IS NULL AND due_date IS NOT NULL
    ) x
) y
GROUP BY currency_id, bucket
