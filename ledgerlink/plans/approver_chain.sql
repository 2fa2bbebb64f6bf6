-- Each HR worker with every top approver it reaches and the fewest edges to it.
WITH RECURSIVE
nodes AS (SELECT DISTINCT freelancer_id AS id FROM hr_worker WHERE freelancer_id IS NOT NULL),
edges AS (
    SELECT DISTINCT freelancer_id AS src, approver_id AS dst FROM hr_worker
    WHERE freelancer_id IS NOT NULL AND approver_id IS NOT NULL AND freelancer_id <> approver_id
),
tops AS (SELECT id FROM nodes WHERE id NOT IN (SELECT src FROM edges)),
walk(id, top, depth) AS (
    SELECT id, id, 0 FROM tops
    UNION
    SELECT e.src, w.top, w.depth + 1
    FROM edges e JOIN walk w ON e.dst = w.id
    WHERE w.depth < (SELECT count(*) FROM nodes)
)
SELECT id AS freelancer_id, top AS top_approver_id, CAST(min(depth) AS INTEGER) AS depth
FROM walk
GROUP BY id, top
