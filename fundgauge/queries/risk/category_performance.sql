-- with: bar_changes
SELECT category, date, count(*) AS fund_count, count(*) FILTER (r > 0) AS rising_funds,
       count(*) FILTER (r < 0) AS falling_funds, median(r) AS median_return,
       product(1 + median(r)) OVER (PARTITION BY category ORDER BY date) AS growth
FROM bar_changes JOIN funds ON symbol = fund_symbol
WHERE r IS NOT NULL
GROUP BY category, date
