-- with: settled_bars
WITH padded AS (
    SELECT *, row_number() OVER w AS n, last_value(close IGNORE NULLS) OVER w AS p,
           coalesce(close - lag(close) OVER w, 0) AS change
    FROM settled_bars
    WINDOW w AS (PARTITION BY fund_symbol ORDER BY date)
), growth AS (
    SELECT *, p / lag(p) OVER (PARTITION BY fund_symbol ORDER BY date) AS factor FROM padded
)
SELECT * EXCLUDE (factor), CASE WHEN isfinite(factor) THEN factor - 1 END AS r FROM growth
