-- Invoice numbers no account line carries, with their open rows and open amount.
SELECT b.NossoNumCNAB,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(b.Situacao = 10 AND b.DataPagamento IS NULL) AS BIGINT) AS open_rows,
       CAST(coalesce(sum(CASE WHEN b.Situacao = 10 AND b.DataPagamento IS NULL THEN b.Valor END), 0) AS DECIMAL(38, 2)) AS open_amount
FROM boleto b
WHERE NOT EXISTS (SELECT 1 FROM contas c WHERE c.NossoNumCNAB = b.NossoNumCNAB)
GROUP BY b.NossoNumCNAB
