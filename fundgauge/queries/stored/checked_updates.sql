-- with: unrounded_updates as unrounded_metrics, rounded_metrics
SELECT *, coalesce(fits AND date IS NOT NULL AND fund_symbol IN (SELECT symbol FROM funds), false)
              AS sound
FROM rounded_metrics
