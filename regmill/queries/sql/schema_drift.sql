WITH rescued AS (
    SELECT *, CASE WHEN json_valid(rescued_data) THEN json_type(rescued_data) END AS kind
    FROM {{raw_rows}}
    WHERE rescued_data IS NOT NULL
), entries AS (
    SELECT *, unnest(CASE WHEN kind = 'OBJECT' THEN json_keys(rescued_data) ELSE [NULL] END) AS path
    FROM rescued
)
SELECT regime, path, count(*) AS row_count, count(DISTINCT file_path) AS files,
       min(file_modification_time) AS first_seen, max(file_modification_time) AS last_seen,
       count(DISTINCT CASE WHEN kind = 'OBJECT'
                           THEN json_extract_string(rescued_data, '/' || path) END)
           AS distinct_values
FROM entries
GROUP BY regime, path
