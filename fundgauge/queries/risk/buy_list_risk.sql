-- with: settled_ratings
WITH buys AS (
    SELECT week_start, fund_symbol FROM settled_ratings WHERE rated_class >= 3
), outcomes AS (
    SELECT week_start, avg(returns_1w) AS mean_return,
           count(*) OVER (PARTITION BY week_start) AS n
    FROM buys JOIN fund_metrics USING (fund_symbol)
    WHERE date <= week_start AND returns_1w IS NOT NULL
    GROUP BY week_start, date
    QUALIFY row_number() OVER (PARTITION BY week_start ORDER BY mean_return) <= ceil(n / 20)
)
SELECT week_start, buy_funds, coalesce(max(n), 0)::INT AS scenarios,
       -max(mean_return) AS value_at_risk, -avg(mean_return) AS expected_shortfall
FROM (SELECT week_start, count(*) AS buy_funds FROM buys GROUP BY 1)
LEFT JOIN outcomes USING (week_start)
GROUP BY week_start, buy_funds
