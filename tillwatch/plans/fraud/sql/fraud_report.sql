-- uses: linked_transactions
SELECT trans_date AS event_dt, passport_num AS passport, fio, phone, event_type,
    TIMESTAMP '2025-06-02 06:00:00' AS report_dt
FROM (
    SELECT *,
        CASE
            WHEN card_num IS NOT NULL AND terminal_city <> lead(terminal_city) OVER w
                AND lead(trans_date) OVER w - trans_date < INTERVAL 1 HOUR THEN 'different cities'
            WHEN listed OR passport_valid_to < TIMESTAMP '2025-05-15' THEN 'invalid passport'
            WHEN valid_to < TIMESTAMP '2025-05-15' THEN 'invalid account'
            WHEN card_num IS NOT NULL
                AND [lag(oper_result, 2) OVER w, lag(oper_result) OVER w, oper_result] = ['REJECT', 'REJECT', 'SUCCESS']
                AND lag(amt, 2) OVER w > lag(amt) OVER w AND lag(amt) OVER w > amt
                AND trans_date - lag(trans_date, 2) OVER w < INTERVAL 20 MINUTE THEN 'selection amount'
        END AS event_type
    FROM linked_transactions
    WINDOW w AS (PARTITION BY card_num ORDER BY trans_date, trans_id)
)
LEFT JOIN fact_blacklist USING (passport_num)
WHERE event_type IS NOT NULL AND trans_date >= TIMESTAMP '2025-05-15'
