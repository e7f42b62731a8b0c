WITH mentions AS (
    UNPIVOT (SELECT reporter_lei, other_cp_lei FROM {{trade_reports}})
    ON COLUMNS(*) INTO NAME source_column VALUE lei
), transaction_mentions AS (
    UNPIVOT (
        SELECT executing_party_lei, submitting_party_lei,
               report.Buyr.AcctOwnr[1].Id.LEI AS buyer_lei,
               report.Sellr.AcctOwnr[1].Id.LEI AS seller_lei
        FROM {{transaction_reports}}
    ) ON COLUMNS(*) INTO NAME source_column VALUE lei
), counted AS (
    SELECT source_column, lei, count(*) AS row_count
    FROM (FROM mentions UNION ALL FROM transaction_mentions)
    GROUP BY source_column, lei
), judged AS (
    SELECT source_column, lei,
           CASE WHEN NOT regexp_full_match(lei, '[A-Z0-9]{18}[0-9]{2}') THEN 'FORMAT'
                WHEN list_reduce(
                    [instr('0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ', c) - 1
                     FOR c IN string_split(lei, '')],
                    lambda rest, n: (rest * CASE WHEN n > 9 THEN 100 ELSE 10 END + n) % 97
                ) <> 1 THEN 'CHECK_DIGITS' END AS problem,
           row_count
    FROM counted
)
SELECT * FROM judged WHERE problem IS NOT NULL
