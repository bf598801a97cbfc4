-- with: settled_ratings, settled_bars
WITH trades AS (
    SELECT fund_symbol, date AS entry_date, lead(date, 5) OVER w AS exit_date,
           lead(close, 5) OVER w / close - 1 AS x
    FROM settled_bars
    WHERE close > 0
    WINDOW w AS (PARTITION BY fund_symbol ORDER BY date)
)
SELECT r.fund_symbol, week_start, rated_class, confidence, entry_date, exit_date,
       x AS realized_return,
       CASE WHEN x <= -0.03 THEN 0 WHEN x <= -0.01 THEN 1 WHEN x < 0.01 THEN 2
            WHEN x < 0.03 THEN 3 WHEN x >= 0.03 THEN 4 END AS realized_class
FROM settled_ratings r
LEFT JOIN trades t ON t.fund_symbol = r.fund_symbol AND week_start - entry_date BETWEEN 0 AND 7
QUALIFY row_number() OVER (PARTITION BY r.fund_symbol, week_start ORDER BY entry_date DESC) = 1
