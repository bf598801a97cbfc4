-- with: settled_bars
WITH RECURSIVE priced AS MATERIALIZED (
    SELECT fund_symbol, date, close, row_number() OVER w AS n,
           greatest(close - lag(close) OVER w, 0) AS gain,
           greatest(lag(close) OVER w - close, 0) AS loss
    FROM settled_bars
    WHERE close IS NOT NULL
    WINDOW w AS (PARTITION BY fund_symbol ORDER BY date)
), walk AS (
    -- Until its first mean is complete, each average collects its share of every value.
    SELECT fund_symbol, date, n, close / 50 AS e50, close / 200 AS e200, gain AS g, loss AS l
    FROM priced
    WHERE n = 1
    UNION ALL
    SELECT b.fund_symbol, b.date, b.n,
           CASE WHEN b.n <= 50 THEN e50 + close / 50 ELSE e50 + 2 / 51 * (close - e50) END,
           CASE WHEN b.n <= 200 THEN e200 + close / 200 ELSE e200 + 2 / 201 * (close - e200) END,
           CASE WHEN b.n <= 15 THEN g ELSE g * 13 / 14 END + gain / 14,
           CASE WHEN b.n <= 15 THEN l ELSE l * 13 / 14 END + loss / 14
    FROM walk JOIN priced b ON b.fund_symbol = walk.fund_symbol AND b.n = walk.n + 1
)
SELECT fund_symbol, date, CASE WHEN n >= 50 THEN e50 END AS ema_50,
       CASE WHEN n >= 200 THEN e200 END AS ema_200,
       CASE WHEN n >= 15 THEN 100 * g / nullif(g + l, 0) END AS wilder_rsi_14
FROM walk
