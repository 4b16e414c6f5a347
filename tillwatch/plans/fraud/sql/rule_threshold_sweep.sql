-- uses: card_sequences
WITH patterns AS (
    SELECT 'different cities' AS event_type, card_num, next_date - trans_date AS span
    FROM card_sequences WHERE city <> next_city
    UNION ALL
    SELECT 'selection amount', card_num, trans_date - first_date FROM card_sequences WHERE after_falling_rejects
), settings AS (
    SELECT event_type, unnest([5, 10, 20, 30, 60, 120, 1440]) AS limit_minutes
    FROM (SELECT unnest(['different cities', 'selection amount']) AS event_type)
)
SELECT s.event_type, limit_minutes, count(card_num) AS alerts, count(DISTINCT card_num) AS cards
FROM settings s LEFT JOIN patterns p ON p.event_type = s.event_type AND span < to_minutes(limit_minutes)
GROUP BY ALL
