-- uses: distinct_transactions, current_terminals
SELECT t.*, terminal_city AS city,
    lead(trans_id) OVER w AS next_trans_id,
    lead(trans_date) OVER w AS next_date,
    lead(terminal_city) OVER w AS next_city,
    lag(trans_date, 2) OVER w AS first_date,
    lag(amt, 2) OVER w AS first_amt,
    lag(amt) OVER w AS second_amt,
    oper_result = 'SUCCESS' AND lag(oper_result) OVER w = 'REJECT' AND lag(oper_result, 2) OVER w = 'REJECT'
        AND amt < lag(amt) OVER w AND lag(amt) OVER w < lag(amt, 2) OVER w AS after_falling_rejects
FROM distinct_transactions t LEFT JOIN current_terminals ON terminal_id = terminal
WHERE card_num IS NOT NULL
WINDOW w AS (PARTITION BY card_num ORDER BY trans_date, trans_id)
