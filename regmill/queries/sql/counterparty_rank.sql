WITH RECURSIVE links AS (
    SELECT lei, neighbour, count(*) AS weight FROM {{firm_links}}
    WHERE trade_id IS NOT NULL
    GROUP BY lei, neighbour
), firms AS (
    SELECT lei, CAST(sum(weight) AS BIGINT) AS trades, count(*) OVER () AS firm_count
    FROM links GROUP BY lei
), scores AS (
    SELECT 0 AS iteration, lei, trades, CAST(1 / firm_count AS DOUBLE) AS score FROM firms
    UNION ALL
    SELECT s.iteration + 1, f.lei, f.trades,
           0.15 / f.firm_count + 0.85 * sum(s.score * l.weight / s.trades)
    FROM scores s JOIN links l ON l.lei = s.lei JOIN firms f ON f.lei = l.neighbour
    WHERE s.iteration < 20
    GROUP BY s.iteration, f.lei, f.trades, f.firm_count
)
SELECT lei, trades, score FROM scores WHERE iteration = 20
