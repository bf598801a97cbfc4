-- with: funds_upsert, rounded_metrics
SELECT * EXCLUDE (fits)
FROM rounded_metrics
WHERE fits AND fund_symbol IN (SELECT symbol FROM funds_upsert)
  AND date > DATE '2023-06-28' AND date <= DATE '2025-06-28'
