WITH RECURSIVE files AS (
    SELECT sender_lei, biz_msg_id, related_biz_msg_id FROM {{emir_files}}
    WHERE sender_lei IS NOT NULL AND biz_msg_id IS NOT NULL
), messages AS (
    SELECT f.sender_lei, f.biz_msg_id, count(*) AS files, min(known.biz_msg_id) AS parent
    FROM files f
    LEFT JOIN (SELECT DISTINCT sender_lei, biz_msg_id FROM files) known
      ON known.sender_lei = f.sender_lei AND known.biz_msg_id = f.related_biz_msg_id
     AND known.biz_msg_id <> f.biz_msg_id
    GROUP BY 1, 2
), descent AS (
    SELECT sender_lei, biz_msg_id, biz_msg_id AS root_biz_msg_id, 0 AS depth
    FROM messages WHERE parent IS NULL
    UNION ALL
    SELECT m.sender_lei, m.biz_msg_id, d.root_biz_msg_id, d.depth + 1
    FROM descent d JOIN messages m ON m.sender_lei = d.sender_lei AND m.parent = d.biz_msg_id
)
SELECT sender_lei, biz_msg_id, files, root_biz_msg_id, depth, depth IS NULL AS in_loop
FROM messages LEFT JOIN descent USING (sender_lei, biz_msg_id)
