-- uses: linked_transactions
SELECT trans_id, trans_date, card_num, amt, oper_result, account_num, valid_to, client_id, passport_num,
    passport_valid_to, phone, terminal_type, terminal_city, listed
FROM linked_transactions
