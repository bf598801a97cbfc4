WITH days AS (
    SELECT fund_symbol AS symbol, b.date AS bar_date, m.date AS metric_date,
           min(m.date) OVER (PARTITION BY fund_symbol) AS first_metric,
           max(m.date) OVER (PARTITION BY fund_symbol) AS last_metric
    FROM (SELECT DISTINCT fund_symbol, date FROM price_bars WHERE date IS NOT NULL) b
    FULL JOIN fund_metrics m USING (fund_symbol, date)
)
SELECT symbol, max(bar_date) AS last_bar_date, max(metric_date) AS last_metric_date,
       count(bar_date) FILTER (last_metric IS NULL OR bar_date > last_metric) AS pending_dates,
       count(bar_date) FILTER (metric_date IS NULL
                               AND bar_date BETWEEN first_metric AND last_metric) AS missing_dates,
       count(metric_date) FILTER (bar_date IS NULL) AS unbacked_dates
FROM funds LEFT JOIN days USING (symbol)
GROUP BY symbol
