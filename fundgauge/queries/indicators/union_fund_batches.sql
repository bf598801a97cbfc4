-- with: response_series as settled_bars, technical_indicators
SELECT f.fetch_id, f.fund_symbol, t.date, t.close AS close_price,
       t.* EXCLUDE (fund_symbol, date, close)
FROM technical_indicators t JOIN price_fetches f ON f.fetch_id = t.fund_symbol
WHERE returns_1w IS NOT NULL
