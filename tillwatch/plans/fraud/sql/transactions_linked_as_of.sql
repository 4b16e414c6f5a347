-- uses: distinct_transactions
WITH cards AS (
    SELECT * REPLACE (rtrim(card_num, ' ') AS card_num) FROM dim_cards_hist h
    QUALIFY row_number() OVER (PARTITION BY rtrim(h.card_num, ' '), effective_from ORDER BY h.card_num) = 1
), terminals AS (
    SELECT * FROM dim_terminals_hist
    QUALIFY row_number() OVER (
        PARTITION BY terminal_id, effective_from
        ORDER BY terminal_type NULLS LAST, terminal_city NULLS LAST, terminal_address NULLS LAST,
            effective_to, deleted_flg
    ) = 1
), in_force AS (
    SELECT t.*,
        CASE WHEN c.deleted_flg = '0' THEN c END AS card,
        CASE WHEN card IS NOT NULL AND a.deleted_flg = '0' THEN a END AS account,
        CASE WHEN account IS NOT NULL AND k.deleted_flg = '0' THEN k END AS holder,
        CASE WHEN m.deleted_flg = '0' THEN m END AS place
    FROM distinct_transactions t
    ASOF LEFT JOIN cards c ON c.card_num = t.card_num AND c.effective_from <= t.trans_date
    ASOF LEFT JOIN dim_accounts_hist a ON a.account_num = c.account_num AND a.effective_from <= t.trans_date
    ASOF LEFT JOIN dim_clients_hist k ON k.client_id = a.client AND k.effective_from <= t.trans_date
    ASOF LEFT JOIN terminals m ON m.terminal_id = t.terminal AND m.effective_from <= t.trans_date
)
SELECT trans_id, trans_date, card_num, amt, oper_result, card.account_num, account.valid_to, holder.client_id,
    holder.passport_num, holder.passport_valid_to, holder.phone, place.terminal_type, place.terminal_city,
    EXISTS (FROM fact_blacklist b WHERE b.passport_num = holder.passport_num AND b.entry_dt <= trans_date) AS listed,
    concat(holder.last_name, ' ', holder.first_name, ' ', holder.patronymic) AS fio
FROM in_force
