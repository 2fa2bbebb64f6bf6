-- Times without a valid profile version, or with several, found by testing each moment
-- between two neighbouring starts or ends.
WITH versions AS (
    SELECT freelancer_id, active_start_time AS since, active_end_time AS until
    FROM worker_profile WHERE active_end_time IS NULL OR active_end_time > active_start_time
), moments AS (
    SELECT freelancer_id, since AS moment FROM versions
    UNION SELECT freelancer_id, until FROM versions WHERE until IS NOT NULL
), times AS (
    SELECT m.freelancer_id, m.moment, (
        SELECT count(*) FROM versions v
        WHERE v.freelancer_id = m.freelancer_id AND v.since <= m.moment AND (v.until IS NULL OR v.until > m.moment)
    ) AS valid, lead(m.moment) OVER (PARTITION BY m.freelancer_id ORDER BY m.moment) AS next
    FROM moments m
), kinds AS (
    SELECT *, CASE WHEN valid = 0 THEN 'gap' WHEN valid = 1 THEN 'single' ELSE 'overlap' END AS kind FROM times
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY freelancer_id ORDER BY moment)
        - row_number() OVER (PARTITION BY freelancer_id, kind ORDER BY moment) AS island
    FROM kinds
)
SELECT freelancer_id, kind, min(moment) AS from_time,
    CASE WHEN bool_and(next IS NOT NULL) THEN max(next) END AS to_time, max(valid) AS max_versions
FROM islands WHERE kind <> 'single' AND NOT (kind = 'gap' AND next IS NULL)
GROUP BY freelancer_id, kind, island
