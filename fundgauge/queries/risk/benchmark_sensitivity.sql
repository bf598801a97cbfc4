-- with: bar_changes
WITH measured AS (
    SELECT own.fund_symbol, count(*) AS days,
           covar_samp(own.r, market.r) / var_samp(market.r) AS beta,
           corr(own.r, market.r) AS correlation,
           stddev_samp(own.r - market.r) * sqrt(252) AS tracking_error
    FROM bar_changes own JOIN bar_changes market USING (date)
    WHERE market.fund_symbol = 'ZQH000' AND own.r IS NOT NULL AND market.r IS NOT NULL
    GROUP BY 1
)
SELECT fund_symbol, coalesce(days, 0)::INT AS shared_days,
       CASE WHEN isfinite(beta) THEN beta END AS beta,
       CASE WHEN isfinite(correlation) THEN correlation END AS correlation,
       tracking_error
FROM (SELECT DISTINCT fund_symbol FROM bar_changes) LEFT JOIN measured USING (fund_symbol)
