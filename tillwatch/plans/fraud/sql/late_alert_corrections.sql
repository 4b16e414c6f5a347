-- uses: distinct_transactions, new_lines, rule_different_cities, rule_selection_amount
WITH with_new_lines AS (
    SELECT trans_id,
        terminal_city <> lead(terminal_city) OVER w AND lead(trans_date) OVER w - trans_date < INTERVAL 1 HOUR AS moved,
        [lag(oper_result, 2) OVER w, lag(oper_result) OVER w, oper_result] = ['REJECT', 'REJECT', 'SUCCESS']
            AND lag(amt, 2) OVER w > lag(amt) OVER w AND lag(amt) OVER w > amt
            AND trans_date - lag(trans_date, 2) OVER w < INTERVAL 20 MINUTE AS guessed
    FROM (FROM distinct_transactions UNION ALL BY NAME FROM new_lines)
    LEFT JOIN current_terminals ON terminal_id = terminal
    WHERE card_num IS NOT NULL
    WINDOW w AS (PARTITION BY card_num ORDER BY trans_date, trans_id)
), alerts_after AS (
    SELECT trans_id, 'different cities' AS event_type FROM with_new_lines WHERE moved
    UNION ALL SELECT trans_id, 'selection amount' FROM with_new_lines WHERE guessed
), alerts_before AS (
    SELECT trans_id, 'different cities' AS event_type FROM rule_different_cities
    UNION ALL SELECT trans_id, 'selection amount' FROM rule_selection_amount
)
SELECT trans_id, event_type, card_num, trans_date, correction
FROM (
    SELECT *, 'added' AS correction FROM (FROM alerts_after EXCEPT FROM alerts_before)
    UNION ALL
    SELECT *, 'withdrawn' FROM (FROM alerts_before EXCEPT FROM alerts_after)
)
JOIN distinct_transactions USING (trans_id)
