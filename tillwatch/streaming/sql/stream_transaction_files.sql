-- uses: good_lines
SELECT file_name, trans_date::DATE AS trans_day, count(*) AS row_count,
    coalesce(sum(amt), 0)::DECIMAL(28, 2) AS total_amount, max(trans_date) AS latest
FROM good_lines
GROUP BY ALL
