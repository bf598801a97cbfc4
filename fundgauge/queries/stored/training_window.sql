SELECT * FROM fund_metrics ORDER BY date DESC, fund_symbol LIMIT 10000
