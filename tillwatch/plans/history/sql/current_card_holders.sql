-- uses: current_cards, current_accounts, current_clients
SELECT card_num, c.account_num, valid_to, client_id, concat(last_name, ' ', first_name, ' ', patronymic) AS fio,
    passport_num, passport_valid_to, phone,
    (SELECT min(entry_dt) FROM fact_blacklist b WHERE b.passport_num = k.passport_num) AS listed_since
FROM current_cards c
LEFT JOIN current_accounts a ON a.account_num = c.account_num
LEFT JOIN current_clients k ON k.client_id = a.client
