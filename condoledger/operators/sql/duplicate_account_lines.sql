-- Account lines carried by two or more rows, nulls equal to nulls.
SELECT NossoNumCNAB, IDCond, NumLoja, CAST(count(*) AS BIGINT) AS lines
FROM contas
GROUP BY NossoNumCNAB, IDCond, NumLoja
HAVING count(*) >= 2
