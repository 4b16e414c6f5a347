-- uses: judged_lines, new_lines
SELECT file_name,
    count(*) FILTER (line_no <> 1) AS data_lines,
    count(reason) AS bad_lines,
    count(*) FILTER (line_no <> 1 AND reason IS NULL AND trans_id IS NULL) AS resent_lines,
    count(trans_id) AS new_lines,
    count(*) FILTER (trans_date::DATE < n.file_date) AS late_lines,
    coalesce(sum(amt), 0)::DECIMAL(28, 2) AS new_amount
FROM transaction_files
LEFT JOIN judged_lines USING (file_name, line_no)
LEFT JOIN new_lines n USING (file_name, line_no)
GROUP BY file_name
