-- uses: distinct_transactions
SELECT terminal, window_start, window_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS transactions, count(*) FILTER (oper_result = 'REJECT') AS rejects
FROM (
    SELECT *, time_bucket(INTERVAL 20 MINUTE, trans_date) - to_minutes(unnest([0, 20, 40])) AS window_start
    FROM distinct_transactions WHERE terminal IS NOT NULL
)
GROUP BY ALL
HAVING rejects >= 3
