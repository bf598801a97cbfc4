-- with: predictions_with_fund
SELECT * EXCLUDE (id) FROM recommendations
UNION ALL
SELECT fund_symbol, recommendation, round(confidence::DECIMAL(38, 9), 4)::DECIMAL(5, 4),
       TRY_CAST(round(TRY_CAST(current_price AS DECIMAL(38, 9)), 2) AS DECIMAL(10, 2)) AS price,
       week_start, TIMESTAMP '2025-06-28 06:00:00'
FROM predictions_with_fund
WHERE current_price IS NULL OR price IS NOT NULL
