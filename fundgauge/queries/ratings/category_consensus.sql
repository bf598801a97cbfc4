-- with: settled_ratings
SELECT week_start, category, count(*) AS rated_funds,
       count(*) FILTER (rated_class >= 3) AS buy_funds,
       count(*) FILTER (rated_class <= 1) AS sell_funds,
       avg(rated_class) AS mean_class,
       first(symbol ORDER BY rated_class DESC, confidence DESC NULLS LAST, symbol)
           FILTER (rated_class >= 3) AS top_symbol
FROM settled_ratings JOIN funds ON symbol = fund_symbol
GROUP BY 1, 2
