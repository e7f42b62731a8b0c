SELECT regime, file_path,
       first_value(file_path) OVER (PARTITION BY regime, content
                                    ORDER BY file_modification_time, file_path)
           AS original_file_path,
       count(*) OVER (PARTITION BY regime, content) AS copies,
       strlen(content) AS size_bytes
FROM (
    SELECT 'emir' AS regime, * FROM emir_landing
    UNION ALL SELECT 'mifir', * FROM mifir_landing
    UNION ALL SELECT 'sftr', * FROM sftr_landing
)
WHERE content <> ''
QUALIFY file_path <> original_file_path
