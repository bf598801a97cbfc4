WITH newest AS (
    SELECT * FROM fund_metrics QUALIFY date = max(date) OVER (PARTITION BY fund_symbol)
)
SELECT fund_symbol, category,
       row_number() OVER (PARTITION BY category ORDER BY sharpe_ratio DESC, symbol)::INT
           AS position,
       name, date, sharpe_ratio, returns_1y, volatility_30d,
       count(*) OVER (PARTITION BY category) AS ranked_funds
FROM newest JOIN funds ON symbol = fund_symbol
WHERE sharpe_ratio IS NOT NULL
QUALIFY position <= 5
