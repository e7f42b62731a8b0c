SELECT h.file_path, h.biz_msg_id, count(b.file_path) AS number_of_records,
       count(*) FILTER (b.payload.New IS NOT NULL) AS new_records,
       count(*) FILTER (b.payload.New IS NULL AND b.payload.Cxl IS NOT NULL) AS cancel_records
FROM {{mifir_files}} h LEFT JOIN mifir_bronze b ON b.file_path = h.file_path
GROUP BY 1, 2
