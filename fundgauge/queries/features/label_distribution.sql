-- with: training_set
SELECT category, date_trunc('month', date)::DATE AS month_start, class AS label,
       count(*) FILTER (t.label = class) AS training_rows,
       count(*) FILTER (t.label = class) / count(*) AS share,
       CASE WHEN abs(avg(future_return) FILTER (t.label = class)) < 1e-12 THEN 0
            ELSE avg(future_return) FILTER (t.label = class) END AS mean_future_return
FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS class FROM training_set) t
LEFT JOIN funds ON symbol = fund_symbol
GROUP BY 1, 2, 3
