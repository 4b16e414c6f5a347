-- uses: distinct_transactions
WITH profiles AS (
    SELECT card_num, grouping(card_num) = 1 AS overall,
        avg(ln(amt)) AS mean, greatest(stddev_samp(ln(amt)), 0.1) AS spread
    FROM distinct_transactions
    WHERE amt > 0 AND oper_result = 'SUCCESS' AND trans_date < TIMESTAMP '2025-05-23'
    GROUP BY ROLLUP (card_num)
    HAVING count(*) >= 10
), scored AS (
    SELECT trans_id, t.card_num, amt, CASE WHEN own.mean IS NULL THEN 'global' ELSE 'card' END AS baseline,
        exp(coalesce(own.mean, common.mean)) AS usual_amount,
        (ln(amt) - coalesce(own.mean, common.mean)) / coalesce(own.spread, common.spread) AS score
    FROM distinct_transactions t
    LEFT JOIN profiles own ON own.card_num = t.card_num
    LEFT JOIN profiles common ON common.overall
    WHERE amt > 0 AND trans_date >= TIMESTAMP '2025-05-23'
)
SELECT * REPLACE (CASE WHEN abs(score) < 1e-6 THEN 0 ELSE score END AS score) FROM scored
