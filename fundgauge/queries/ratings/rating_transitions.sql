-- with: settled_ratings
WITH steps AS (
    SELECT fund_symbol, rated_class AS from_class,
           lead(rated_class) OVER (PARTITION BY fund_symbol ORDER BY week_start) AS to_class
    FROM settled_ratings
)
SELECT from_class, to_class, count(fund_symbol) AS transitions,
       count(DISTINCT fund_symbol) AS fund_count,
       transitions / nullif(sum(transitions) OVER (PARTITION BY from_class), 0) AS share
FROM (SELECT (i // 5)::INT AS from_class, (i % 5)::INT AS to_class FROM range(25) t(i))
LEFT JOIN steps USING (from_class, to_class)
GROUP BY 1, 2
