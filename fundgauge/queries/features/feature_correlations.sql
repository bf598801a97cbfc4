-- with: training_values, variable_positions
WITH measured AS (
    SELECT a.variable AS variable_a, b.variable AS variable_b, count(*) AS n,
           CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END
               AS correlation
    FROM training_values a JOIN training_values b USING (fund_symbol, date)
    WHERE a.position < b.position
    GROUP BY 1, 2
)
SELECT a.variable AS variable_a, b.variable AS variable_b, coalesce(n, 0) AS training_rows,
       correlation
FROM variable_positions a
JOIN variable_positions b ON a.position < b.position
LEFT JOIN measured m ON m.variable_a = a.variable AND m.variable_b = b.variable
