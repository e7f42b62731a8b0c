WITH files AS (
    SELECT 'emir' AS regime, file_path, sender_lei AS sender FROM {{emir_files}}
    UNION ALL
    SELECT 'mifir', file_path, vendor_submitting_entity_id FROM {{mifir_files}}
)
SELECT f.regime, f.file_path, f.sender, count(r.file_path) AS total_rows,
       count(r.corrupted_record) AS rejected_rows,
       rejected_rows / nullif(total_rows, 0) AS rejection_rate
FROM files f LEFT JOIN {{raw_rows}} r ON r.regime = f.regime AND r.file_path = f.file_path
GROUP BY 1, 2, 3
