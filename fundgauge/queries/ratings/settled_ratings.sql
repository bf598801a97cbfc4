SELECT *, list_position(['STRONG_SELL', 'SELL', 'HOLD', 'BUY', 'STRONG_BUY'], recommendation) - 1
              AS rated_class
FROM recommendations
WHERE fund_symbol IS NOT NULL AND rated_class >= 0
QUALIFY row_number() OVER (
    PARTITION BY fund_symbol, week_start ORDER BY created_at DESC, id DESC) = 1
