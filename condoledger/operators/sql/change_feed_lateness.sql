-- Per arrival day of the change feed: rows, late rows, re-delivered rows and worst delay.
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY change_seq ORDER BY loaded_at) AS rn
    FROM boleto_changes
)
SELECT CAST(loaded_at AS DATE) AS arrival_day,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(loaded_at > changed_at + INTERVAL 24 HOUR) AS BIGINT) AS late_rows,
       CAST(count_if(rn > 1) AS BIGINT) AS redelivered_rows,
       CAST(max(trunc((epoch_us(loaded_at) - epoch_us(changed_at)) / 1000000.0)) AS BIGINT) AS max_delay_seconds
FROM r
GROUP BY arrival_day
