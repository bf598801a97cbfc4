-- with: recommendation_outcomes
WITH weeks AS (
    SELECT week_start, count(*) AS rated_funds,
           count(*) FILTER (rated_class >= 3) AS buy_funds,
           count(*) FILTER (rated_class <= 1) AS sell_funds,
           avg(realized_return) AS all_return,
           avg(realized_return) FILTER (rated_class >= 3) AS buy_return,
           avg(realized_return) FILTER (rated_class <= 1) AS sell_return
    FROM recommendation_outcomes
    WHERE realized_return IS NOT NULL
    GROUP BY 1
), grown AS (
    SELECT *, product(1 + coalesce(buy_return, 0)) OVER (ORDER BY week_start) AS buy_growth,
           product(1 + all_return) OVER (ORDER BY week_start) AS all_growth
    FROM weeks
)
SELECT *, buy_growth / greatest(1, max(buy_growth) OVER (ORDER BY week_start)) - 1 AS buy_drawdown
FROM grown
