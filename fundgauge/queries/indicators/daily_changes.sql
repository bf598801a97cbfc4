-- with: bar_changes
SELECT fund_symbol, date, n::INT AS bar_number, p AS padded_close, r AS daily_return,
       CASE WHEN change > 0 THEN change ELSE 0 END AS gain,
       CASE WHEN change < 0 THEN -change ELSE 0 END AS loss
FROM bar_changes
