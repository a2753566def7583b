-- Final daily collections over the whole feed: each change counts once, as first delivered.
WITH first_copies AS (
    SELECT * FROM boleto_changes
    QUALIFY row_number() OVER (PARTITION BY change_seq ORDER BY loaded_at) = 1
)
SELECT CAST(DataPagamento AS DATE) AS pay_date,
       CAST(count(*) AS BIGINT) AS payments,
       CAST(count(DISTINCT NossoNumCNAB) AS BIGINT) AS invoices,
       CAST(coalesce(sum(ValorPagamento), 0) AS DECIMAL(38, 2)) AS amount
FROM first_copies
WHERE op = 'U' AND DataPagamento IS NOT NULL
GROUP BY pay_date
