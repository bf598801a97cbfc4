SELECT unnest(names) AS variable, generate_subscripts(names, 1)::INT AS position
FROM (SELECT ['returns_1w', 'returns_1m', 'returns_3m', 'returns_6m', 'returns_1y',
              'volatility_30d', 'sharpe_ratio', 'rsi_14', 'price_to_sma50', 'price_to_sma200',
              'sma50_to_sma200', 'future_return'] AS names)
