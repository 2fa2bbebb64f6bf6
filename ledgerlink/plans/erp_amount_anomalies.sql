-- Active ERP versions with inconsistent amounts or currency.
SELECT history_id, supplier_id, supplier_invoice_number, problems
FROM (
    SELECT history_id, supplier_id, supplier_invoice_number,
           list_filter([
               CASE WHEN total_amount_incl_tax < total_amount_excl_tax THEN 'gross_below_net' END,
               CASE WHEN total_amount_excl_tax < 0 THEN 'negative_net' END,
               CASE WHEN currency_id IS NULL OR trim(currency_id) = '' THEN 'missing_currency' END,
               CASE WHEN total_amount_excl_tax IS NULL OR total_amount_incl_tax IS NULL
                    THEN 'missing_amount' END
           ], lambda p: p IS NOT NULL) AS problems
    FROM erp_invoice_history
    WHERE active = 1
) a
WHERE len(problems) > 0
