-- uses: linked_transactions
SELECT DISTINCT trans_id, trans_date, client_id, passport_num, passport_valid_to, listed,
    coalesce(passport_valid_to < trans_date::DATE, false) AS expired
FROM linked_transactions
WHERE listed OR expired
