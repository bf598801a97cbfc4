-- with: rounded_metrics
SELECT * EXCLUDE (fits), TIMESTAMP '2025-06-28 06:00:00' AS created_at
FROM rounded_metrics
WHERE fits AND fund_symbol IN (SELECT symbol FROM funds)
