-- with: engineered_features
WITH ahead AS (
    SELECT fund_symbol, date, lead(date, 5) OVER w AS exit_date,
           lead(close_price, 5) OVER w / nullif(close_price, 0) - 1 AS future_return
    FROM engineered_features
    WINDOW w AS (PARTITION BY fund_symbol ORDER BY date)
)
SELECT *, CASE WHEN future_return <= -0.03 THEN 0 WHEN future_return <= -0.01 THEN 1
               WHEN future_return < 0.01 THEN 2 WHEN future_return < 0.03 THEN 3
               WHEN future_return >= 0.03 THEN 4 END AS label,
       ['STRONG_SELL', 'SELL', 'HOLD', 'BUY', 'STRONG_BUY'][label + 1] AS label_name
FROM ahead
