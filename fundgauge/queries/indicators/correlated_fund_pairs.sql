-- with: bar_changes
WITH moves AS (
    SELECT symbol, category, date, r
    FROM bar_changes JOIN funds ON symbol = fund_symbol
    WHERE r IS NOT NULL AND date > DATE '2024-06-28' AND date <= DATE '2025-06-28'
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, category, count(*)::INT AS shared_days,
       corr(a.r, b.r) AS correlation
FROM moves a JOIN moves b USING (category, date)
WHERE a.symbol < b.symbol
GROUP BY 1, 2, 3
HAVING count(*) >= 126 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r) AND corr(a.r, b.r) >= 0.95
