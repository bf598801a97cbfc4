-- with: parsed_price_lines
SELECT fund_symbol, date, close, volume, CASE WHEN bad THEN line_text END AS bad_line
FROM parsed_price_lines
WHERE NOT skipped
