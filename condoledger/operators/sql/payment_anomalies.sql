-- Rows and billed amount per payment anomaly kind; all seven kinds listed.
WITH kinds AS (
    SELECT 'date_without_amount' AS kind, DataPagamento IS NOT NULL AND ValorPagamento IS NULL AS hit, Valor FROM boleto
    UNION ALL SELECT 'amount_without_date', ValorPagamento IS NOT NULL AND DataPagamento IS NULL, Valor FROM boleto
    UNION ALL SELECT 'settled_with_open_code', coalesce(Situacao = 10, false) AND DataPagamento IS NOT NULL AND ValorPagamento IS NOT NULL, Valor FROM boleto
    UNION ALL SELECT 'settled_code_without_payment', coalesce(Situacao = 40, false) AND DataPagamento IS NULL, Valor FROM boleto
    UNION ALL SELECT 'null_status', Situacao IS NULL, Valor FROM boleto
    UNION ALL SELECT 'null_amount', Valor IS NULL, Valor FROM boleto
    UNION ALL SELECT 'null_month', MesReferencia IS NULL, Valor FROM boleto
), names AS (
    SELECT unnest(['date_without_amount', 'amount_without_date', 'settled_with_open_code',
                   'settled_code_without_payment', 'null_status', 'null_amount', 'null_month']) AS kind
)
SELECT n.kind,
       CAST(coalesce(count_if(k.hit), 0) AS BIGINT) AS rows,
       CAST(coalesce(sum(CASE WHEN k.hit THEN k.Valor END), 0) AS DECIMAL(38, 2)) AS amount
FROM names n LEFT JOIN kinds k ON k.kind = n.kind
GROUP BY n.kind
