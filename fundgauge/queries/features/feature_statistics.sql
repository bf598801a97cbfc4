-- with: training_values
SELECT variable AS feature, position, count(*) AS training_rows,
       CASE WHEN min(x) = max(x) THEN min(x) ELSE avg(x) END AS mean_value,
       CASE WHEN min(x) = max(x) THEN 0 ELSE stddev_pop(x) END AS deviation,
       CASE WHEN min(x) = max(x) THEN 1 ELSE stddev_pop(x) END AS scale_value
FROM training_values
WHERE variable <> 'future_return'
GROUP BY variable, position
