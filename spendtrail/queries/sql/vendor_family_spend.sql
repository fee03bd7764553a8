-- uses: live_items
WITH RECURSIVE traits AS (
    SELECT lifnr, nullif(regexp_replace(telf1, '[^0-9]', '', 'g'), '') AS phone,
        nullif(lower(trim(name1, ' ')), '') AS firm, nullif(lower(trim(ort01, ' ')), '') AS town
    FROM lfa1
), links AS (
    SELECT a.lifnr AS one, b.lifnr AS other FROM traits a JOIN traits b USING (phone)
    UNION SELECT a.lifnr, b.lifnr FROM traits a JOIN traits b USING (firm, town)
), reach(lifnr, relative) AS (
    SELECT lifnr, lifnr FROM lfa1
    UNION SELECT lifnr, other FROM reach JOIN links ON one = relative
), vendors AS (
    SELECT lifnr, min(relative) AS family_id,
        (SELECT coalesce(sum(netwr), 0) FROM live_items WHERE lifnr = reach.lifnr) AS own_spend
    FROM reach GROUP BY lifnr
)
SELECT lifnr, family_id, count(*) OVER kin AS family_size, own_spend,
    sum(own_spend) OVER kin AS family_spend,
    100 * sum(own_spend) OVER kin / nullif(sum(own_spend) OVER (), 0) AS family_pct
FROM vendors WINDOW kin AS (PARTITION BY family_id)
