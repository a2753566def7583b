-- Distinct account lines that fail a report join, with the first failing reason.
WITH lines AS (
    SELECT NossoNumCNAB, IDCond, NumLoja, count(*) AS lines
    FROM contas
    GROUP BY NossoNumCNAB, IDCond, NumLoja
), flagged AS (
    SELECT l.*,
           CASE WHEN NOT EXISTS (SELECT 1 FROM boleto b WHERE b.NossoNumCNAB = l.NossoNumCNAB) THEN 'no_invoice'
                WHEN l.IDCond IS NULL OR NOT EXISTS (SELECT 1 FROM condominios c WHERE c.IDCond = l.IDCond) THEN 'no_condominium'
                WHEN l.NumLoja IS NULL OR NOT EXISTS (SELECT 1 FROM lojas u WHERE u.IDCond = l.IDCond AND u.NumLoja = l.NumLoja) THEN 'no_unit'
           END AS reason
    FROM lines l
)
SELECT NossoNumCNAB, IDCond, NumLoja, reason, CAST(lines AS BIGINT) AS lines
FROM flagged
WHERE reason IS NOT NULL
