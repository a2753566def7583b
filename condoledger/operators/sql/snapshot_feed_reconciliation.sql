-- Invoices whose merged state differs from the extract, compared as multisets of rows.
WITH latest AS (
    SELECT * FROM boleto_changes
    QUALIFY row_number() OVER (PARTITION BY NossoNumCNAB ORDER BY change_seq DESC, loaded_at) = 1
), merged AS (
    SELECT NossoNumCNAB, MesReferencia, DataVencimento, DataPagamento, Valor, ValorPagamento, Situacao
    FROM latest WHERE op <> 'D'
), bc AS (
    SELECT NossoNumCNAB, MesReferencia, DataVencimento, DataPagamento, Valor, ValorPagamento, Situacao, count(*) AS n
    FROM boleto WHERE NossoNumCNAB IN (SELECT NossoNumCNAB FROM latest)
    GROUP BY ALL
), mc AS (
    SELECT *, 1 AS n FROM merged
), diff AS (
    SELECT DISTINCT coalesce(bc.NossoNumCNAB, mc.NossoNumCNAB) AS NossoNumCNAB
    FROM bc FULL OUTER JOIN mc
      ON bc.NossoNumCNAB = mc.NossoNumCNAB
     AND bc.MesReferencia IS NOT DISTINCT FROM mc.MesReferencia
     AND bc.DataVencimento IS NOT DISTINCT FROM mc.DataVencimento
     AND bc.DataPagamento IS NOT DISTINCT FROM mc.DataPagamento
     AND bc.Valor IS NOT DISTINCT FROM mc.Valor
     AND bc.ValorPagamento IS NOT DISTINCT FROM mc.ValorPagamento
     AND bc.Situacao IS NOT DISTINCT FROM mc.Situacao
    WHERE bc.n IS DISTINCT FROM mc.n
)
SELECT d.NossoNumCNAB,
       CASE WHEN NOT EXISTS (SELECT 1 FROM boleto b WHERE b.NossoNumCNAB = d.NossoNumCNAB) THEN 'inserted'
            WHEN NOT EXISTS (SELECT 1 FROM merged m WHERE m.NossoNumCNAB = d.NossoNumCNAB) THEN 'deleted'
            ELSE 'updated' END AS change,
       (SELECT min(Situacao) FROM boleto b WHERE b.NossoNumCNAB = d.NossoNumCNAB) AS before_status,
       (SELECT max(Situacao) FROM merged m WHERE m.NossoNumCNAB = d.NossoNumCNAB) AS after_status,
       coalesce((SELECT count(*) FROM boleto b WHERE b.NossoNumCNAB = d.NossoNumCNAB AND b.DataPagamento IS NOT NULL) = 0
                AND EXISTS (SELECT 1 FROM merged m WHERE m.NossoNumCNAB = d.NossoNumCNAB AND m.DataPagamento IS NOT NULL), false) AS became_paid
FROM diff d
