WITH spellings AS (
    SELECT symbol, translate(trim(symbol, ' '), 'abcdefghijklmnopqrstuvwxyz',
                             'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS spelling
    FROM (SELECT symbol FROM funds UNION SELECT fund_symbol FROM price_bars)
), likely AS (
    SELECT a.symbol AS fund_symbol, min(b.symbol) AS likely_symbol
    FROM spellings a JOIN spellings b USING (spelling)
    WHERE b.symbol IN (SELECT symbol FROM funds)
    GROUP BY 1
)
SELECT fund_symbol, count(DISTINCT bar_id) AS deliveries, min(date) AS first_date,
       max(date) AS last_date, likely_symbol
FROM price_bars LEFT JOIN likely USING (fund_symbol)
WHERE fund_symbol IS NOT NULL AND fund_symbol NOT IN (SELECT symbol FROM funds)
GROUP BY fund_symbol, likely_symbol
