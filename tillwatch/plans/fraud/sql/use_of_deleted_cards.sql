-- uses: distinct_transactions
SELECT trans_id, trans_date, t.card_num, terminal, amt, oper_result, effective_from AS deleted_at
FROM distinct_transactions t
JOIN dim_cards_hist c ON rtrim(c.card_num, ' ') = t.card_num AND effective_from <= trans_date
QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY effective_from DESC, c.card_num) = 1 AND deleted_flg <> '0'
