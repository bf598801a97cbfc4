-- with: technical_indicators
SELECT fund_symbol, name, category, t.* EXCLUDE (fund_symbol, volume)
FROM technical_indicators t JOIN funds ON symbol = fund_symbol
WHERE returns_1w IS NOT NULL
QUALIFY date = max(date) OVER (PARTITION BY fund_symbol)
