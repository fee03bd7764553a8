-- uses: anomaly_report
SELECT count(*) AS total_findings,
    count(*) FILTER (risk_level = 'HIGH') AS high_findings,
    count(*) FILTER (risk_level = 'MEDIUM') AS medium_findings
FROM anomaly_report
