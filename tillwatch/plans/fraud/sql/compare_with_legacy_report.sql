-- uses: fraud_report, fraud_report_all_versions
SELECT event_dt::DATE AS event_day, event_type,
    count(*) FILTER (side = 'current') AS current_rows,
    count(*) FILTER (side = 'legacy') AS legacy_rows,
    count(*) FILTER (side = 'only current') AS only_current,
    count(*) FILTER (side = 'only legacy') AS only_legacy
FROM (
    SELECT *, 'current' AS side FROM fraud_report
    UNION ALL SELECT *, 'legacy' FROM fraud_report_all_versions
    UNION ALL SELECT *, 'only current' FROM (FROM fraud_report EXCEPT FROM fraud_report_all_versions)
    UNION ALL SELECT *, 'only legacy' FROM (FROM fraud_report_all_versions EXCEPT FROM fraud_report)
)
GROUP BY ALL
