-- Workers in approval loops: members of strongly connected components of two or more.
WITH RECURSIVE
edges AS (
    SELECT DISTINCT freelancer_id AS src, approver_id AS dst FROM hr_worker
    WHERE freelancer_id IS NOT NULL AND approver_id IS NOT NULL AND freelancer_id <> approver_id
),
reach(src, dst) AS (
    SELECT src, dst FROM edges
    UNION
    SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src
)
SELECT a.src AS freelancer_id, min(a.dst) AS cycle_id, count(DISTINCT a.dst) AS cycle_size
FROM reach a JOIN reach b ON a.src = b.dst AND a.dst = b.src
GROUP BY a.src
