-- with: settled_bars
SELECT *
FROM settled_bars
WHERE fund_symbol IN (SELECT symbol FROM funds)
  AND date > DATE '2023-06-28' AND date <= DATE '2025-06-28'
