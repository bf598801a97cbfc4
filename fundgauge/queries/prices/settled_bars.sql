-- with: keyed_deliveries
SELECT fund_symbol, date, close, volume
FROM keyed_deliveries
QUALIFY row_number() OVER (PARTITION BY fund_symbol, date ORDER BY fetched_at DESC, bar_id DESC) = 1
