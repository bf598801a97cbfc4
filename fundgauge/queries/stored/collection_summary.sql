-- with: collected_metrics
SELECT fund_symbol, count(*) AS collected_rows
FROM collected_metrics
GROUP BY ROLLUP (fund_symbol)
HAVING count(*) > 0
