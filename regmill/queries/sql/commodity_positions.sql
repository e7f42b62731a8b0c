WITH products AS (
    SELECT reporter_lei, deal.NtnlQty.FrstLeg.TtlQty AS quantity,
           CAST(to_json(deal.Cmmdty) AS VARCHAR) AS taxonomy
    FROM {{open_positions}}
), holdings AS (
    SELECT regexp_extract_all(taxonomy, '"BasePdct":"([^"]*)"', 1)[1] AS base_product,
           regexp_extract_all(taxonomy, '"SubPdct":"([^"]*)"', 1)[1] AS sub_product,
           regexp_extract_all(taxonomy, '"AddtlSubPdct":"([^"]*)"', 1)[1] AS additional_sub_product,
           reporter_lei, count(*) AS held_positions, coalesce(sum(quantity), 0) AS held
    FROM products
    GROUP BY 1, 2, 3, 4
)
SELECT base_product, sub_product, additional_sub_product,
       CAST(sum(held_positions) AS BIGINT) AS positions, count(*) AS reporters,
       sum(held) AS quantity,
       first(reporter_lei ORDER BY held DESC, reporter_lei) AS top_reporter_lei,
       max(held) AS top_quantity
FROM holdings
WHERE base_product IS NOT NULL
GROUP BY 1, 2, 3
