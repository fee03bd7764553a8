-- uses: rollup_fact, vendor_scorecard, spend_by_group
SELECT 'rollup_fact' AS table_name, count(*) AS n_rows, coalesce(sum(netwr), 0) AS control_total
FROM rollup_fact
UNION ALL SELECT 'vendor_scorecard', count(*), coalesce(sum(total_spend), 0) FROM vendor_scorecard
UNION ALL SELECT 'spend_by_group', count(*), coalesce(sum(total_spend), 0) FROM spend_by_group
