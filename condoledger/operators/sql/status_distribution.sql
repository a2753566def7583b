-- Rows, billed and paid amounts per status code, and whether the reports drop it.
SELECT Situacao,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(coalesce(sum(Valor), 0) AS DECIMAL(38, 2)) AS billed,
       CAST(count_if(DataPagamento IS NOT NULL) AS BIGINT) AS paid_rows,
       CAST(coalesce(sum(CASE WHEN DataPagamento IS NOT NULL THEN ValorPagamento END), 0) AS DECIMAL(38, 2)) AS paid_amount,
       Situacao IS NULL OR Situacao IN (20, 30) AS excluded
FROM boleto
GROUP BY Situacao
