-- uses: judged_transactions
SELECT trans_id, trans_date, card_num, terminal, amt, client_id, terminal_city,
    CASE
        WHEN different_cities THEN 'different cities'
        WHEN invalid_passport THEN 'invalid passport'
        WHEN invalid_account THEN 'invalid account'
        WHEN selection_amount THEN 'selection amount'
    END AS event_type
FROM judged_transactions
