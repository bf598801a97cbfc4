WITH zoned AS (
    SELECT fund_symbol, date, rsi_14, max(date) OVER (PARTITION BY fund_symbol) AS newest,
           CASE WHEN rsi_14 >= 70 THEN 'overbought'
                WHEN rsi_14 <= 30 THEN 'oversold' END AS rsi_zone
    FROM fund_metrics
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY fund_symbol ORDER BY date)
              - row_number() OVER (PARTITION BY fund_symbol, rsi_zone ORDER BY date) AS island
    FROM zoned
)
SELECT fund_symbol, min(date) AS start_date, max(date) AS end_date, rsi_zone,
       count(*)::INT AS bar_count,
       CASE rsi_zone WHEN 'overbought' THEN max(rsi_14) ELSE min(rsi_14) END AS extreme_rsi,
       max(date) = max(newest) AS ongoing
FROM islands
WHERE rsi_zone IS NOT NULL
GROUP BY fund_symbol, rsi_zone, island
