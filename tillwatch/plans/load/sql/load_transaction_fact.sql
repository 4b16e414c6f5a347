-- uses: good_lines
SELECT *, NULL::DATE AS file_date FROM fact_transactions
UNION ALL BY NAME
SELECT * EXCLUDE (file_name, line_no) FROM good_lines
