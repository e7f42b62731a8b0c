SELECT reporter_lei, day, count(*) AS positions, count(*) - count(days_old) AS unvalued,
       count(*) FILTER (days_old > 7) AS stale, CAST(max(days_old) AS INTEGER) AS max_age_days
FROM (
    SELECT *, CASE WHEN contract_value IS NOT NULL
                   THEN day - CAST(valuation.TmStmp AT TIME ZONE 'UTC' AS DATE) END AS days_old
    FROM {{daily_positions}}
)
GROUP BY reporter_lei, day
