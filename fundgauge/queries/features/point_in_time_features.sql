-- with: carried_features
SELECT id, r.fund_symbol, week_start, recommendation, c.date AS metric_date,
       c.* EXCLUDE (fund_symbol, date, close_price)
FROM recommendations r
ASOF LEFT JOIN carried_features c ON r.fund_symbol = c.fund_symbol AND r.week_start >= c.date
