SELECT *, effective_to <> old_effective_to AS repaired
FROM (
    SELECT * REPLACE (
        coalesce(lead(effective_from) OVER w - INTERVAL 1 DAY, TIMESTAMP '5999-12-01') AS effective_to
    ), h.effective_to AS old_effective_to
    FROM dim_accounts_hist h
    WINDOW w AS (PARTITION BY account_num ORDER BY effective_from)
)
