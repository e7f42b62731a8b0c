WITH entries AS (
    SELECT payload.CmonTradData.TxData.TxId.UnqTxIdr AS trade_id, ingested_at,
           CAST(file_modification_time AT TIME ZONE 'UTC' AS DATE) AS reporting_date,
           generate_subscripts(payload.CtrPtySpcfcData.CtrPty.Bnfcry, 1) AS place,
           unnest(payload.CtrPtySpcfcData.CtrPty.Bnfcry) AS entry
    FROM emir_bronze
)
SELECT trade_id, reporting_date, CAST(place - 1 AS INTEGER) AS sequence_no,
       entry.Lgl.Id.LEI AS beneficiary_lei,
       entry.Lgl.Id.Othr.Id.Id AS beneficiary_other_id,
       entry.Ntrl.Id.Id.Id AS beneficiary_natural_person_id,
       CASE WHEN beneficiary_lei IS NOT NULL THEN 'LEGAL'
            WHEN beneficiary_natural_person_id IS NOT NULL THEN 'NATURAL'
            ELSE 'OTHER' END AS beneficiary_type,
       ingested_at
FROM entries
WHERE entry IS NOT NULL
