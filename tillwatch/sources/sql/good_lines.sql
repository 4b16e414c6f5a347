-- uses: judged_lines
SELECT file_name, file_date, line_no,
    TRY_CAST(f[1] AS BIGINT) AS trans_id,
    TRY_CAST(f[2] AS TIMESTAMP) AS trans_date,
    nullif(f[4], '') AS card_num,
    nullif(f[5], '') AS oper_type,
    TRY_CAST(replace(f[3], ',', '.') AS DECIMAL(18, 2)) AS amt,
    nullif(f[6], '') AS oper_result,
    nullif(f[7], '') AS terminal
FROM judged_lines
WHERE reason IS NULL
