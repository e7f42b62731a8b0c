WITH files AS (
    SELECT *, CASE WHEN sender_lei IS NOT NULL
                   THEN TRY_CAST(batch_name[8:8] AS INTEGER) END AS file_version
    FROM {{emir_files}} LEFT JOIN {{emir_row_counts}} USING (file_path)
), decided AS (
    SELECT *, CASE WHEN file_version IS NULL THEN file_path ELSE first_value(file_path) OVER (
                  PARTITION BY sender_lei, batch_name[1:6], batch_name[10:15]
                  ORDER BY file_version DESC, file_modification_time DESC, file_path DESC
              ) END AS current_file_path
    FROM files
)
SELECT file_path, file_version, current_file_path, current_file_path = file_path AS is_current,
       CASE WHEN is_current THEN 0 ELSE coalesce(total - rejected, 0) END AS superseded_rows
FROM decided
