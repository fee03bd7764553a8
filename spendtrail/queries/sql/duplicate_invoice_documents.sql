SELECT belnr, gjahr, lifnr, bldat, dmbtr,
    lag(belnr) OVER bills AS previous_belnr, lag(gjahr) OVER bills AS previous_gjahr,
    bldat - lag(bldat) OVER bills AS days_since_last
FROM rbkp WHERE rbstat IS DISTINCT FROM 'R' AND lifnr NOTNULL AND bldat NOTNULL AND dmbtr NOTNULL
WINDOW bills AS (PARTITION BY lifnr, dmbtr ORDER BY bldat, belnr, gjahr)
QUALIFY days_since_last <= 30
