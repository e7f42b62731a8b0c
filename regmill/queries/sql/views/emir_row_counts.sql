SELECT file_path, count(*) AS total, count(corrupted_record) AS rejected
FROM emir_bronze GROUP BY file_path
