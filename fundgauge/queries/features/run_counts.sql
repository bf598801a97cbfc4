-- with: return_labels, training_set
SELECT CASE WHEN grouping(l.fund_symbol) = 1 THEN 'total' ELSE 'fund' END AS row_kind,
       coalesce(l.fund_symbol, 'ALL') AS fund_symbol, count(*) AS metric_rows,
       count(l.label) AS labelled_rows, count(t.label) AS training_rows,
       min(l.date) AS first_date, max(l.date) AS last_date
FROM return_labels l LEFT JOIN training_set t ON l.fund_symbol = t.fund_symbol AND l.date = t.date
GROUP BY ROLLUP (l.fund_symbol)
