-- uses: distinct_transactions
WITH steps AS (
    SELECT *, lag(oper_result) OVER w = 'REJECT' AND oper_result IN ('REJECT', 'SUCCESS') AND amt < lag(amt) OVER w
        AND trans_date - lag(trans_date) OVER w < INTERVAL 20 MINUTE AS continues
    FROM distinct_transactions WHERE card_num IS NOT NULL
    WINDOW w AS (PARTITION BY card_num ORDER BY trans_date, trans_id)
), numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER w AS run, row_number() OVER w AS place
    FROM steps WINDOW w AS (PARTITION BY card_num ORDER BY trans_date, trans_id)
)
SELECT arg_min(trans_id, place) AS first_trans_id, card_num, min(trans_date) AS start_date, max(trans_date) AS end_date,
    arg_min(amt, place) AS first_amt, arg_max(amt, place) AS last_amt,
    count(*) FILTER (oper_result = 'REJECT') AS rejects, arg_max(oper_result, place) = 'SUCCESS' AS succeeded
FROM numbered
GROUP BY card_num, run
HAVING rejects >= 2
