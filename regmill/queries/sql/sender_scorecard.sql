WITH senders AS (
    SELECT sender_lei, count(*) AS files, count(related_biz_msg_id) AS corrections,
           CAST(coalesce(sum(total), 0) AS BIGINT) AS total_rows,
           CAST(coalesce(sum(rejected), 0) AS BIGINT) AS rejected_rows,
           count(*) FILTER (number_of_records <> coalesce(total, 0)) AS count_mismatches,
           rejected_rows / nullif(total_rows, 0) AS rejection_rate
    FROM {{emir_files}} LEFT JOIN {{emir_row_counts}} USING (file_path)
    GROUP BY sender_lei
)
SELECT *, CASE WHEN rejection_rate IS NOT NULL
               THEN rank() OVER (ORDER BY rejection_rate NULLS LAST) END AS quality_rank
FROM senders
