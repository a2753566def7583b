-- One row per change_seq: the first delivered copy's values and its arrival time.
SELECT change_seq, op, changed_at, loaded_at, NossoNumCNAB, MesReferencia,
       DataVencimento, DataPagamento, Valor, ValorPagamento, Situacao
FROM boleto_changes
QUALIFY row_number() OVER (PARTITION BY change_seq ORDER BY loaded_at) = 1
