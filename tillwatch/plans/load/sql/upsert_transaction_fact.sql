-- uses: good_lines, distinct_transactions
SELECT *, 'fact' AS origin FROM distinct_transactions WHERE trans_id NOT IN (SELECT trans_id FROM good_lines)
UNION ALL BY NAME
SELECT * EXCLUDE (file_name, file_date, line_no),
    CASE WHEN trans_id IN (SELECT trans_id FROM fact_transactions) THEN 'both' ELSE 'files' END AS origin
FROM good_lines
QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY file_date DESC, file_name DESC, line_no DESC) = 1
