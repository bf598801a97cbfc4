SELECT * FROM fund_metrics WHERE fund_symbol = 'ZQH000' ORDER BY date DESC LIMIT 365
