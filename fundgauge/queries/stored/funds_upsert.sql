WITH winners AS (
    SELECT symbol, name, category
    FROM fund_listings
    WHERE length(symbol) <= 10 AND length(name) <= 200 AND coalesce(length(category), 0) <= 100
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY submitted_at DESC, listing_id DESC) = 1
)
SELECT winners.*, coalesce(created_at, TIMESTAMP '2025-06-28 06:00:00') AS created_at
FROM winners LEFT JOIN funds USING (symbol)
UNION ALL
SELECT * FROM funds ANTI JOIN winners USING (symbol)
