-- with: return_labels
WITH crossings AS (
    SELECT fund_symbol, date, CASE WHEN sma_50 > sma_200 THEN 'up' ELSE 'down' END AS direction,
           sma_50, sma_200
    FROM fund_metrics
    WHERE sma_50 <> sma_200
    QUALIFY (sma_50 > sma_200)
        <> lag(sma_50 > sma_200) OVER (PARTITION BY fund_symbol ORDER BY date)
)
SELECT crossings.*, lag(date) OVER (PARTITION BY fund_symbol ORDER BY date) AS previous_crossover,
       future_return
FROM crossings JOIN return_labels USING (fund_symbol, date)
