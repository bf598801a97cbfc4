-- with: recommendation_outcomes
SELECT rated_class, realized_class, count(fund_symbol) AS ratings,
       ratings / nullif(sum(ratings) OVER (PARTITION BY rated_class), 0) AS share_of_rated,
       ratings / nullif(sum(ratings) OVER (PARTITION BY realized_class), 0) AS share_of_realized
FROM (SELECT (i // 5)::INT AS rated_class, (i % 5)::INT AS realized_class FROM range(25) t(i))
LEFT JOIN recommendation_outcomes USING (rated_class, realized_class)
GROUP BY 1, 2
