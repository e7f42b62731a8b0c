WITH persons AS (
    SELECT report.ExctgPty AS firm,
           unnest(flatten([
               [o.Id.Prsn FOR o IN report.Buyr.AcctOwnr], [d.Prsn FOR d IN report.Buyr.DcsnMakr],
               [o.Id.Prsn FOR o IN report.Sellr.AcctOwnr], [d.Prsn FOR d IN report.Sellr.DcsnMakr]
           ])) AS person
    FROM {{transaction_reports}}
)
SELECT person.Othr.Id AS person_id,
       count(DISTINCT [lower(trim(person.FrstNm, ' ')), lower(trim(person.Nm, ' '))])
           FILTER (person.FrstNm IS NOT NULL AND person.Nm IS NOT NULL) AS names,
       count(DISTINCT person.BirthDt) AS birth_dates, count(*) AS mentions,
       count(DISTINCT firm) AS firms
FROM persons
WHERE person.Othr.Id IS NOT NULL
GROUP BY 1
HAVING names > 1 OR birth_dates > 1
