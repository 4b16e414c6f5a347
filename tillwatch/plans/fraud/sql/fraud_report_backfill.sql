-- uses: transactions_linked_as_of, rule_selection_amount
SELECT trans_id, trans_date::DATE AS report_day, trans_date AS event_dt, passport_num AS passport, fio, phone,
    CASE
        WHEN card_num IS NOT NULL AND terminal_city <> lead(terminal_city) OVER w
            AND lead(trans_date) OVER w - trans_date < INTERVAL 1 HOUR THEN 'different cities'
        WHEN listed OR passport_valid_to < trans_date::DATE THEN 'invalid passport'
        WHEN valid_to < trans_date::DATE THEN 'invalid account'
        WHEN trans_id IN (SELECT trans_id FROM rule_selection_amount) THEN 'selection amount'
    END AS event_type
FROM transactions_linked_as_of
WINDOW w AS (PARTITION BY card_num ORDER BY trans_date, trans_id)
QUALIFY event_type IS NOT NULL
