-- uses: good_lines
SELECT * FROM good_lines
WHERE trans_id NOT IN (SELECT trans_id FROM fact_transactions)
QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY file_date, file_name, line_no) = 1
