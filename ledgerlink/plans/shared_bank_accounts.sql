-- Account numbers (white space removed, upper case) registered for two or more freelancers.
WITH a AS (
    SELECT upper(regexp_replace(b.iban, '\s+', '', 'g')) AS iban, r.freelancer_id
    FROM bank_account b
    LEFT JOIN internal_record r ON r.internal_record_id = b.internal_record_id
                                AND r.freelancer_id IS NOT NULL
    WHERE b.iban IS NOT NULL
)
SELECT iban, count(DISTINCT freelancer_id) AS freelancers,
       list_sort(list(DISTINCT freelancer_id) FILTER (WHERE freelancer_id IS NOT NULL)) AS freelancer_ids,
       count(*) AS accounts
FROM a
GROUP BY iban
HAVING count(DISTINCT freelancer_id) >= 2
