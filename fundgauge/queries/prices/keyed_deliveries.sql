SELECT fund_symbol, date, bar_id, CASE WHEN isfinite(close) THEN close END AS close, volume,
       fetched_at
FROM price_bars
WHERE fund_symbol IS NOT NULL AND date IS NOT NULL
