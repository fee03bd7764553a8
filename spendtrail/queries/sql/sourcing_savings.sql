-- uses: live_items
WITH bought AS (SELECT * FROM live_items WHERE menge > 0 AND netpr > 0)
SELECT own.ebeln, own.ebelp, own.lifnr, matnr, own.bedat, own.menge, own.netpr,
    other.lifnr AS best_lifnr, other.netpr AS best_netpr,
    (own.netpr - other.netpr)::DECIMAL(25, 2) * own.menge AS saving
FROM bought own JOIN bought other USING (matnr, meins)
WHERE other.lifnr <> own.lifnr AND own.bedat - other.bedat BETWEEN 0 AND 90
QUALIFY row_number() OVER (PARTITION BY own.ebeln, own.ebelp ORDER BY other.netpr, other.lifnr) = 1
    AND 20 * own.netpr > 21 * other.netpr
