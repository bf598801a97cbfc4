SELECT *, row_number() OVER (PARTITION BY fund_symbol ORDER BY date DESC)::INT AS recency
FROM fund_metrics
QUALIFY recency <= 365
