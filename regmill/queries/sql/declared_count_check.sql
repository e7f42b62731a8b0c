SELECT file_path, number_of_records AS declared, coalesce(total, 0) AS actual,
       actual - declared AS difference,
       CASE WHEN file_name IS NULL THEN 'NO_HEADER' WHEN declared IS NULL THEN 'UNDECLARED'
            WHEN difference = 0 THEN 'MATCH' ELSE 'MISMATCH' END AS status
FROM {{emir_files}} FULL JOIN {{emir_row_counts}} USING (file_path)
