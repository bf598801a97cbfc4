-- with: keyed_deliveries
WITH audits AS (
    SELECT fund_symbol, week_start, max(created_at) AS known_at
    FROM recommendations
    WHERE fund_symbol IS NOT NULL
    GROUP BY 1, 2
), known AS (
    SELECT fund_symbol, week_start, date, close
    FROM audits JOIN keyed_deliveries USING (fund_symbol)
    WHERE fetched_at <= known_at AND date <= week_start
    QUALIFY row_number() OVER (
        PARTITION BY fund_symbol, week_start, date ORDER BY fetched_at DESC, bar_id DESC) = 1
), aged AS (
    SELECT *, row_number() OVER (PARTITION BY fund_symbol, week_start ORDER BY date DESC) AS age
    FROM known
)
SELECT fund_symbol, week_start, known_at, count(date) AS known_bars, max(date) AS last_date,
       arg_max(close, date) AS last_close,
       arg_max(close, date) / nullif(arg_max(close, date) FILTER (age > 5), 0) - 1 AS returns_1w,
       CASE WHEN count(close) FILTER (age <= 50) = 50 THEN avg(close) FILTER (age <= 50) END
           AS sma_50
FROM audits LEFT JOIN aged USING (fund_symbol, week_start)
GROUP BY 1, 2, 3
