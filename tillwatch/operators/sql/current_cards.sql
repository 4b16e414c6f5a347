SELECT rtrim(h.card_num, ' ') AS card_num, account_num
FROM dim_cards_hist h
WHERE effective_to = TIMESTAMP '5999-12-01' AND deleted_flg = '0'
QUALIFY row_number() OVER (PARTITION BY rtrim(h.card_num, ' ') ORDER BY effective_from DESC, h.card_num) = 1
