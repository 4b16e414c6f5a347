SELECT card_num,
    CASE WHEN count(version) = 0 THEN 'unknown' WHEN count(trans_id) = 0 THEN 'unused' ELSE 'used' END AS status,
    count(version) AS versions, count(DISTINCT trans_id) AS transactions,
    min(trans_date) AS first_use, max(trans_date) AS last_use
FROM (
    FROM fact_transactions
    UNION ALL BY NAME
    SELECT rtrim(card_num, ' ') AS card_num, 1 AS version FROM dim_cards_hist
)
GROUP BY card_num
