-- uses: current_terminals
WITH located AS (
    SELECT t.*, terminal_city FROM fact_transactions t LEFT JOIN current_terminals ON terminal_id = terminal
)
SELECT trans_id, trans_date, card_num, terminal_city,
    lead(trans_date) OVER w AS next_date, lead(terminal_city) OVER w AS next_city,
    lag(trans_date) OVER w AS prev_date, lag(amt) OVER w AS prev_amt, lag(oper_result) OVER w AS prev_result,
    lag(trans_date, 2) OVER w AS prev2_date, lag(amt, 2) OVER w AS prev2_amt, lag(oper_result, 2) OVER w AS prev2_result
FROM located WHERE card_num IS NOT NULL
WINDOW w AS (PARTITION BY card_num ORDER BY trans_date, trans_id)
UNION ALL BY NAME
SELECT trans_id, trans_date, card_num, terminal_city FROM located WHERE card_num IS NULL
