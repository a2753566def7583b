-- Current invoice state: latest change per invoice by change_seq replaces its rows; deletes remove them.
WITH latest AS (
    SELECT * FROM boleto_changes
    QUALIFY row_number() OVER (PARTITION BY NossoNumCNAB ORDER BY change_seq DESC, loaded_at) = 1
), merged AS (
    SELECT b.* FROM boleto b
    WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.NossoNumCNAB = b.NossoNumCNAB)
    UNION ALL
    SELECT NossoNumCNAB, MesReferencia, DataVencimento, DataPagamento, Valor, ValorPagamento, Situacao
    FROM latest WHERE op <> 'D'
)
SELECT * FROM merged
