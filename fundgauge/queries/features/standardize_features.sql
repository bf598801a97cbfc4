-- with: training_values, latest_complete_row, feature_statistics
WITH cells AS (
    SELECT 'train' AS row_use, fund_symbol, date, label, variable, x FROM training_values
    UNION ALL
    SELECT 'score', fund_symbol, date, NULL, variable, x
    FROM (UNPIVOT latest_complete_row ON COLUMNS(* EXCLUDE (fund_symbol, date, close_price))
          INTO NAME variable VALUE x)
), scaled AS (
    SELECT row_use, fund_symbol, date, label, feature, (x - mean_value) / scale_value AS z
    FROM cells JOIN feature_statistics ON feature = variable
)
SELECT * EXCLUDE (label), label
FROM scaled
PIVOT (first(z) FOR feature IN (
    'returns_1w', 'returns_1m', 'returns_3m', 'returns_6m', 'returns_1y', 'volatility_30d',
    'sharpe_ratio', 'rsi_14', 'price_to_sma50', 'price_to_sma200', 'sma50_to_sma200'))
