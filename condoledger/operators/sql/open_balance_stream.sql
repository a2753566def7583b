-- Final open balance per unit: each invoice's latest change by change_seq, open ones linked to their units.
WITH latest AS (
    SELECT * FROM boleto_changes
    QUALIFY row_number() OVER (PARTITION BY NossoNumCNAB ORDER BY change_seq DESC, loaded_at) = 1
), open_invoices AS (
    SELECT NossoNumCNAB, Valor FROM latest
    WHERE op <> 'D' AND Situacao = 10 AND DataPagamento IS NULL
), lines AS (
    SELECT DISTINCT NossoNumCNAB, IDCond, NumLoja FROM contas
    WHERE IDCond IS NOT NULL AND NumLoja IS NOT NULL
)
SELECT l.IDCond, l.NumLoja,
       CAST(count(*) AS BIGINT) AS open_invoices,
       CAST(coalesce(sum(o.Valor), 0) AS DECIMAL(38, 2)) AS open_amount
FROM open_invoices o
JOIN lines l USING (NossoNumCNAB)
GROUP BY l.IDCond, l.NumLoja
