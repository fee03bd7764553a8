-- uses: rollup_fact, anomaly_report
WITH activity AS (
    SELECT lifnr, count(*) AS n_lines, coalesce(sum(netwr), 0) AS total_spend,
        100 * sum(on_time_delivery::INT) / count(*) AS on_time_pct
    FROM rollup_fact WHERE lifnr IS NOT NULL GROUP BY lifnr
), profiles AS (
    SELECT lifnr, n_lines, total_spend, on_time_pct,
        count(*) FILTER (risk_level = 'HIGH') AS high_findings,
        count(*) FILTER (risk_level = 'MEDIUM') AS medium_findings,
        count(DISTINCT anomaly_type) AS n_anomaly_types
    FROM activity LEFT JOIN anomaly_report USING (lifnr) GROUP BY ALL
)
SELECT profiles.*,
    CASE
        WHEN lfa1.lifnr IS NULL THEN 'unknown'
        WHEN loevm = 'X' THEN 'deleted'
        WHEN sperr = 'X' THEN 'blocked'
        ELSE 'active'
    END AS master_status,
    rank() OVER (ORDER BY high_findings DESC, medium_findings DESC) AS risk_rank
FROM profiles LEFT JOIN lfa1 ON lfa1.lifnr = profiles.lifnr
