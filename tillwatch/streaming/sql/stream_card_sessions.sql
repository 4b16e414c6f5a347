-- uses: distinct_transactions
WITH spaced AS (
    SELECT *, trans_date - lag(trans_date) OVER w < INTERVAL 20 MINUTE AS continues
    FROM distinct_transactions WHERE card_num IS NOT NULL
    WINDOW w AS (PARTITION BY card_num ORDER BY trans_date, trans_id)
), numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER w AS session_no
    FROM spaced WINDOW w AS (PARTITION BY card_num ORDER BY trans_date, trans_id)
)
SELECT card_num, min(trans_date) AS session_start, max(trans_date) AS session_end, count(*) AS transactions,
    count(*) FILTER (oper_result = 'REJECT') AS rejects,
    coalesce(sum(amt) FILTER (oper_result = 'SUCCESS'), 0)::DECIMAL(28, 2) AS success_amount
FROM numbered
GROUP BY card_num, session_no
