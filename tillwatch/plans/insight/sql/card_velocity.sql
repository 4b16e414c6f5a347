-- uses: distinct_transactions
SELECT trans_id, card_num, trans_date,
    count(*) OVER past_hour AS count_1h,
    count(*) FILTER (oper_result = 'REJECT') OVER past_hour AS rejects_1h,
    count(*) OVER past_day AS count_24h,
    coalesce(sum(amt) FILTER (oper_result = 'SUCCESS') OVER past_day, 0)::DECIMAL(28, 2) AS success_amount_24h
FROM distinct_transactions
WHERE card_num IS NOT NULL
WINDOW past_hour AS (PARTITION BY card_num ORDER BY epoch_us(trans_date) RANGE 3600000000 - 1 PRECEDING),
    past_day AS (PARTITION BY card_num ORDER BY epoch_us(trans_date) RANGE 86400000000 - 1 PRECEDING)
