WITH copies AS (
    SELECT t.*, rtrim(c.card_num, ' ') AS sequence, valid_to, k.passport_num, passport_valid_to, phone, terminal_city,
        concat(last_name, ' ', first_name, ' ', patronymic) AS fio, b.passport_num IS NOT NULL AS listed,
        row_number() OVER (
            ORDER BY trans_date, trans_id, c.effective_from, a.effective_from, k.effective_from, m.effective_from,
                terminal_city
        ) AS place
    FROM fact_transactions t
    LEFT JOIN dim_terminals_hist m ON m.terminal_id = t.terminal
    LEFT JOIN dim_cards_hist c ON rtrim(c.card_num, ' ') = t.card_num
    LEFT JOIN dim_accounts_hist a ON a.account_num = c.account_num
    LEFT JOIN dim_clients_hist k ON k.client_id = a.client
    LEFT JOIN fact_blacklist b ON b.passport_num = k.passport_num
), on_own_card AS (
    SELECT *, lag({'time': trans_date, 'amt': amt, 'result': oper_result}) OVER w AS previous
    FROM copies WINDOW w AS (PARTITION BY card_num ORDER BY place)
), in_sequence AS (
    SELECT *, lag(previous) OVER w AS earlier, lead({'time': trans_date, 'city': terminal_city}) OVER w AS successor
    FROM on_own_card WINDOW w AS (PARTITION BY sequence ORDER BY place)
)
SELECT trans_date AS event_dt, passport_num AS passport, fio, phone,
    CASE
        WHEN successor.city <> terminal_city AND successor.time < trans_date + INTERVAL 1 HOUR THEN 'different cities'
        WHEN listed OR passport_valid_to < TIMESTAMP '2025-05-15' THEN 'invalid passport'
        WHEN valid_to < TIMESTAMP '2025-05-15' THEN 'invalid account'
        WHEN [earlier.result, previous.result, oper_result] = ['REJECT', 'REJECT', 'SUCCESS']
            AND earlier.amt > previous.amt AND previous.amt > amt
            AND trans_date < earlier.time + INTERVAL 20 MINUTE THEN 'selection amount'
    END AS event_type,
    TIMESTAMP '2025-06-02 06:00:00' AS report_dt
FROM in_sequence
WHERE event_type IS NOT NULL AND trans_date >= TIMESTAMP '2025-05-15'
