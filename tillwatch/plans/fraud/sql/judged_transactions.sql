-- uses: rule_different_cities, rule_invalid_passport, rule_invalid_account, rule_selection_amount
SELECT DISTINCT trans_id, trans_date, card_num, terminal, amt, client_id, terminal_city,
    trans_id IN (SELECT trans_id FROM rule_different_cities) AS different_cities,
    trans_id IN (SELECT trans_id FROM rule_invalid_passport) AS invalid_passport,
    trans_id IN (SELECT trans_id FROM rule_invalid_account) AS invalid_account,
    trans_id IN (SELECT trans_id FROM rule_selection_amount) AS selection_amount
FROM linked_transactions
