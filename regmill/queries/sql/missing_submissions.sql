WITH covered AS (
    SELECT DISTINCT sender_lei, CAST(header_creation_ts AT TIME ZONE 'UTC' AS DATE) AS day
    FROM {{emir_files}}
    WHERE sender_lei IS NOT NULL AND header_creation_ts IS NOT NULL
), expected AS (
    SELECT sender_lei,
           CAST(unnest(generate_series(min(day), (SELECT max(day) FROM covered), INTERVAL 1 DAY))
                AS DATE) AS missing_date
    FROM covered
    GROUP BY sender_lei
)
SELECT sender_lei, missing_date, max(day) AS last_covered_date
FROM expected JOIN covered USING (sender_lei)
WHERE day <= missing_date AND isodow(missing_date) <= 5
GROUP BY sender_lei, missing_date
HAVING max(day) < missing_date
