WITH RECURSIVE links AS (
    SELECT DISTINCT lei, neighbour FROM {{firm_links}}
), firms AS (
    SELECT lei, count(*) AS counterparties, min(neighbour) > lei AS may_be_least
    FROM links GROUP BY lei
), reached AS (
    SELECT lei, lei AS origin FROM firms WHERE may_be_least
    UNION
    SELECT l.neighbour, r.origin FROM reached r JOIN links l ON l.lei = r.lei
    WHERE l.neighbour > r.origin
)
SELECT lei, min(origin) AS group_lei, count(*) OVER (PARTITION BY min(origin)) AS group_size,
       counterparties
FROM firms JOIN reached USING (lei)
GROUP BY lei, counterparties
