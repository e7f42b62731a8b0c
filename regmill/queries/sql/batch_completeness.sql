WITH batches AS (
    SELECT sender_lei, batch_name[10:15] AS batch_date,
           CAST(batch_name[4:6] AS INTEGER) AS batch_size, count(*) AS files,
           list(CAST(batch_name[1:3] AS INTEGER)) AS indexes,
           max(file_modification_time) AS last_arrival
    FROM {{emir_files}}
    WHERE sender_lei IS NOT NULL AND batch_name <> ''
    GROUP BY 1, 2, 3
), gaps AS (
    SELECT *, [CAST(n AS INTEGER) FOR n IN range(1, batch_size + 1)
               IF NOT list_contains(indexes, n)] AS missing_indexes
    FROM batches
)
SELECT sender_lei, batch_date, batch_size, files,
       CAST(batch_size - len(missing_indexes) AS INTEGER) AS received, missing_indexes,
       len(missing_indexes) = 0 AS is_complete, last_arrival
FROM gaps
