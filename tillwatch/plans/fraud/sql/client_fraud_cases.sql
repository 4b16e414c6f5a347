-- uses: classify_transactions
WITH spaced AS (
    SELECT *, trans_date - lag(trans_date) OVER w < INTERVAL 24 HOUR AS continues
    FROM classify_transactions WHERE event_type IS NOT NULL AND client_id IS NOT NULL
    WINDOW w AS (PARTITION BY client_id ORDER BY trans_date, trans_id)
), numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER w AS case_no
    FROM spaced WINDOW w AS (PARTITION BY client_id ORDER BY trans_date, trans_id)
)
SELECT client_id, case_no::INTEGER AS case_no, min(trans_date) AS opened_at, max(trans_date) AS closed_at,
    count(*) AS alerts, count(DISTINCT card_num) AS cards, coalesce(sum(amt), 0)::DECIMAL(28, 2) AS total_amount,
    string_agg(DISTINCT event_type, ',' ORDER BY event_type) AS event_types
FROM numbered
GROUP BY ALL
