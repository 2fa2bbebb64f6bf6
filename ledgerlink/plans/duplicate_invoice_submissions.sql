-- Invoice numbers one freelancer used on more than one portal invoice.
SELECT freelancer_id, erp_invoice_number, count(*) AS invoices,
       list_sort(list(portal_invoice_id)) AS portal_invoice_ids
FROM portal_invoice
WHERE freelancer_id IS NOT NULL AND erp_invoice_number IS NOT NULL
GROUP BY freelancer_id, erp_invoice_number
HAVING count(*) > 1
