-- uses: linked_transactions
SELECT DISTINCT trans_id, trans_date, card_num, account_num, valid_to,
    (trans_date::DATE - valid_to::DATE)::INTEGER AS days_overdue
FROM linked_transactions
WHERE valid_to < trans_date::DATE
