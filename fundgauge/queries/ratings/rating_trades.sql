-- with: recommendation_outcomes
WITH turns AS (
    SELECT fund_symbol, week_start, entry_date, rated_class > 2 AS buys
    FROM recommendation_outcomes
    WHERE entry_date IS NOT NULL AND rated_class != 2
    QUALIFY buys != lag(buys, 1, false) OVER (PARTITION BY fund_symbol ORDER BY week_start)
), holdings AS (
    SELECT fund_symbol, week_start AS opened_week, lead(week_start) OVER w AS closed_week,
           entry_date AS buy_date, lead(entry_date) OVER w AS sell_date
    FROM turns
    WINDOW w AS (PARTITION BY fund_symbol ORDER BY week_start)
    QUALIFY buys
)
SELECT fund_symbol, opened_week, closed_week, buy_date, max(date) AS end_date,
       (count(*) - 1)::INT AS bars_held,
       nullif(arg_max(close, date) / arg_min(close, date), 'Infinity'::DOUBLE) - 1 AS trade_return,
       min(close) / arg_min(close, date) - 1 AS worst_return
FROM holdings JOIN settled_bars USING (fund_symbol)
WHERE close > 0 AND date BETWEEN buy_date AND coalesce(sell_date, date)
GROUP BY fund_symbol, opened_week, closed_week, buy_date
