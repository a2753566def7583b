-- Version history per invoice from the de-duplicated feed, ordered by change_seq.
WITH d AS (
    SELECT * FROM boleto_changes
    QUALIFY row_number() OVER (PARTITION BY change_seq ORDER BY loaded_at) = 1
)
SELECT NossoNumCNAB, change_seq, op,
       changed_at AS valid_from,
       lead(changed_at) OVER w AS valid_to,
       lead(change_seq) OVER w IS NULL AND op <> 'D' AS is_current,
       MesReferencia, DataVencimento, DataPagamento, Valor, ValorPagamento, Situacao
FROM d
WINDOW w AS (PARTITION BY NossoNumCNAB ORDER BY change_seq)
