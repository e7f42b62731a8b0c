WITH reports AS (
    SELECT payload.New AS report, ingested_at,
           CAST(coalesce(
               try_strptime(regexp_extract(file_name, '^\d+_(\d{14})_', 1), '%Y%m%d%H%M%S'),
               file_modification_time AT TIME ZONE 'UTC') AS DATE) AS reporting_date
    FROM mifir_bronze
    WHERE payload.New.TxId IS NOT NULL
), sides AS (
    SELECT report.TxId AS transaction_id, reporting_date, ingested_at, 'BUYER' AS side,
           report.Buyr AS lists FROM reports
    UNION ALL SELECT report.TxId, reporting_date, ingested_at, 'SELLER', report.Sellr FROM reports
), entries AS (
    SELECT *, 'ACCT_OWNR' AS party_role, generate_subscripts(lists.AcctOwnr, 1) AS place,
           unnest(lists.AcctOwnr) AS holder FROM sides
    UNION ALL BY NAME
    SELECT *, 'DCSN_MAKR' AS party_role, generate_subscripts(lists.DcsnMakr, 1) AS place,
           unnest(lists.DcsnMakr) AS decider FROM sides
), parties AS (
    SELECT *, coalesce(holder.Id.Prsn, decider.Prsn) AS person FROM entries
    WHERE holder IS NOT NULL OR decider IS NOT NULL
)
SELECT transaction_id, side, party_role, CAST(place - 1 AS INTEGER) AS sequence_no, reporting_date,
       coalesce(holder.Id.LEI, decider.LEI) AS party_lei,
       NULL::VARCHAR AS party_other_id, NULL::VARCHAR AS party_other_id_scheme,
       NULL::VARCHAR AS party_other_id_scheme_proprietary,
       holder.Id.MIC AS party_mic, holder.Id.Intl AS party_intl_person_id,
       holder.CtryOfBrnch AS party_country_of_branch,
       person.FrstNm AS person_first_name, person.Nm AS person_last_name,
       person.BirthDt AS person_birth_dt, NULL::VARCHAR AS person_country,
       person.Othr.Id AS person_other_id, person.Othr.SchmeNm.Cd AS person_other_scheme,
       person.Othr.SchmeNm.Prtry AS person_other_scheme_proprietary, ingested_at
FROM parties
