-- Profile freelancers linked by a shared account number or e-mail, as connected components.
WITH RECURSIVE
nodes AS (SELECT DISTINCT freelancer_id AS id FROM worker_profile WHERE freelancer_id IS NOT NULL),
keyed AS (
    SELECT DISTINCT 'iban:' || upper(regexp_replace(b.iban, '\s+', '', 'g')) AS k, r.freelancer_id AS id
    FROM bank_account b JOIN internal_record r ON r.internal_record_id = b.internal_record_id
    WHERE b.iban IS NOT NULL AND regexp_replace(b.iban, '\s+', '', 'g') <> ''
      AND r.freelancer_id IN (SELECT id FROM nodes)
    UNION
    SELECT DISTINCT 'email:' || lower(trim(primary_email)), freelancer_id
    FROM worker_profile
    WHERE freelancer_id IS NOT NULL AND primary_email IS NOT NULL AND trim(primary_email) <> ''
),
mins AS (SELECT k, min(id) AS m FROM keyed GROUP BY k),
star AS (SELECT keyed.id, mins.m FROM keyed JOIN mins ON mins.k = keyed.k WHERE keyed.id <> mins.m),
edges AS (SELECT id AS a, m AS b FROM star UNION SELECT m, id FROM star),
reach(id, other) AS (
    SELECT id, id FROM nodes
    UNION
    SELECT r.id, e.b FROM reach r JOIN edges e ON r.other = e.a
)
SELECT id AS freelancer_id, min(other) AS cluster_id, count(DISTINCT other) AS cluster_size
FROM reach
GROUP BY id
HAVING count(DISTINCT other) >= 2
