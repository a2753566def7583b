-- Invoice numbers on two or more rows, with their number of distinct versions.
WITH v AS (
    SELECT NossoNumCNAB, MesReferencia, DataVencimento, DataPagamento, Valor, ValorPagamento, Situacao,
           count(*) AS n
    FROM boleto
    GROUP BY ALL
)
SELECT NossoNumCNAB, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS versions,
       count(*) > 1 AS conflicting
FROM v
GROUP BY NossoNumCNAB
HAVING sum(n) >= 2
