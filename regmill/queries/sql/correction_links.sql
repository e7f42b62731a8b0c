SELECT c.file_path, c.sender_lei, c.biz_msg_id, c.related_biz_msg_id,
       count(o.file_path) AS candidates,
       first(o.file_path ORDER BY o.file_modification_time, o.file_path) AS original_file_path,
       CAST(floor((epoch_us(c.file_modification_time) - epoch_us(min(o.file_modification_time)))
                  / 1000000) AS BIGINT) AS lag_seconds
FROM {{emir_files}} c
LEFT JOIN {{emir_files}} o
  ON o.sender_lei = c.sender_lei AND o.biz_msg_id = c.related_biz_msg_id
 AND o.file_path <> c.file_path
WHERE c.related_biz_msg_id IS NOT NULL
GROUP BY 1, 2, 3, 4, c.file_modification_time
