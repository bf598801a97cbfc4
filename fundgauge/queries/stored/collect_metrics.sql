-- with: collected_metrics
SELECT collected_metrics.*, coalesce(created_at, TIMESTAMP '2025-06-28 06:00:00') AS created_at
FROM collected_metrics LEFT JOIN fund_metrics USING (fund_symbol, date)
UNION ALL
SELECT * FROM fund_metrics ANTI JOIN collected_metrics USING (fund_symbol, date)
