-- with: engineered_features, training_values
WITH ranked AS (
    SELECT fund_symbol, date, variable,
           rank() OVER (PARTITION BY date, variable ORDER BY x)
               + (count(*) OVER (PARTITION BY date, variable, x) - 1) / 2 AS mean_rank
    FROM training_values JOIN engineered_features USING (fund_symbol, date)
    WHERE lookahead_fills = 0
)
SELECT date, a.variable AS feature, count(*) AS fund_count,
       CASE WHEN count(DISTINCT a.mean_rank) = 1 OR count(DISTINCT b.mean_rank) = 1 THEN NULL
            WHEN abs(corr(a.mean_rank, b.mean_rank)) < 1e-12 THEN 0
            ELSE corr(a.mean_rank, b.mean_rank) END AS rank_correlation
FROM ranked a JOIN ranked b USING (fund_symbol, date)
WHERE a.variable <> 'future_return' AND b.variable = 'future_return'
GROUP BY 1, 2
HAVING count(*) >= 3
