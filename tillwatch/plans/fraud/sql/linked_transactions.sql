-- uses: current_card_holders, current_terminals
SELECT t.*, h.* EXCLUDE (card_num, fio), coalesce(fio, '  ') AS fio, terminal_type, terminal_city,
    listed_since IS NOT NULL AS listed
FROM fact_transactions t
LEFT JOIN current_card_holders h ON h.card_num = t.card_num
LEFT JOIN current_terminals ON terminal_id = terminal
