-- uses: vendor_scorecard
SELECT lifnr, vendor_name, on_time_delivery_rate,
    CASE
        WHEN on_time_delivery_rate >= 90 THEN 'good'
        WHEN on_time_delivery_rate >= 75 THEN 'warning'
        ELSE 'bad'
    END AS band
FROM vendor_scorecard
