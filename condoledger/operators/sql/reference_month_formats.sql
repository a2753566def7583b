-- Billing-month texts by format, and those naming another month than the due date.
WITH f AS (
    SELECT CASE WHEN MesReferencia IS NULL THEN 'null'
                WHEN regexp_full_match(MesReferencia, '[0-9]{4}-(0[1-9]|1[0-2])') THEN 'yyyy-MM'
                WHEN regexp_full_match(MesReferencia, '(0[1-9]|1[0-2])/[0-9]{4}') THEN 'MM/yyyy'
                ELSE 'other' END AS format,
           MesReferencia, DataVencimento
    FROM boleto
), p AS (
    SELECT format,
           CASE WHEN format = 'yyyy-MM' THEN make_date(CAST(substr(MesReferencia, 1, 4) AS INT), CAST(substr(MesReferencia, 6, 2) AS INT), 1)
                WHEN format = 'MM/yyyy' THEN make_date(CAST(substr(MesReferencia, 4, 4) AS INT), CAST(substr(MesReferencia, 1, 2) AS INT), 1)
           END AS pm,
           DataVencimento
    FROM f
), names AS (
    SELECT unnest(['yyyy-MM', 'MM/yyyy', 'null', 'other']) AS format
)
SELECT n.format,
       CAST(count(p.format) AS BIGINT) AS rows,
       CAST(count_if(p.pm IS NOT NULL AND p.DataVencimento IS NOT NULL
                     AND p.pm <> date_trunc('month', CAST(p.DataVencimento AS DATE))) AS BIGINT) AS due_month_differs
FROM names n LEFT JOIN p ON p.format = n.format
GROUP BY n.format
