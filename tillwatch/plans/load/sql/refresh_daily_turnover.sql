-- uses: distinct_transactions, new_lines
SELECT trans_date::DATE AS trans_day, terminal, oper_type,
    count(*) AS transactions,
    count(*) FILTER (oper_result = 'REJECT') AS rejects,
    coalesce(sum(amt) FILTER (oper_result = 'SUCCESS'), 0)::DECIMAL(28, 2) AS success_amount
FROM (FROM distinct_transactions UNION ALL BY NAME FROM new_lines)
GROUP BY ALL
