SELECT fund_symbol, date,
       COLUMNS('^(?:close_price|returns_.*|volatility_30d|sharpe_ratio|rsi_14)$')::DOUBLE AS '\0',
       close_price::DOUBLE / nullif(sma_50, 0)::DOUBLE AS price_to_sma50,
       close_price::DOUBLE / nullif(sma_200, 0)::DOUBLE AS price_to_sma200,
       sma_50::DOUBLE / nullif(sma_200, 0)::DOUBLE AS sma50_to_sma200
FROM fund_metrics
