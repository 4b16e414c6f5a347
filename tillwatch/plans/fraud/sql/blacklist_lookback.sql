-- uses: current_clients, linked_transactions
WITH newly_listed AS (
    SELECT passport_num, min(file_date) AS first_file
    FROM blacklist_files ANTI JOIN fact_blacklist USING (passport_num) GROUP BY ALL
), holders AS (
    SELECT DISTINCT passport_num, client_id, first_file,
        EXISTS (FROM current_clients c WHERE c.client_id = h.client_id AND c.passport_num = h.passport_num)
            AS still_held
    FROM newly_listed JOIN dim_clients_hist h USING (passport_num)
)
SELECT h.*, count(trans_id) AS transactions,
    coalesce(sum(amt) FILTER (oper_result = 'SUCCESS'), 0)::DECIMAL(28, 2) AS success_amount,
    max(trans_date) AS last_use
FROM holders h LEFT JOIN (SELECT DISTINCT * FROM linked_transactions) t ON t.client_id = h.client_id
GROUP BY ALL
