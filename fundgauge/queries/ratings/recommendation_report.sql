SELECT fund_symbol, week_start,
       fund_symbol || repeat(' ', 8 - length(fund_symbol)) || ' - ' || name AS title_line,
       '  Recommendation: ' || recommendation || repeat(' ', 12 - length(recommendation))
           || ' (Confidence: ' || round(confidence * 100, 1) || '%)' AS rating_line,
       '  Current Price: $' || current_price AS price_line
FROM recommendations r JOIN funds ON symbol = fund_symbol
WHERE week_start = (SELECT max(week_start) FROM recommendations)
QUALIFY row_number() OVER (PARTITION BY fund_symbol ORDER BY r.created_at DESC, id DESC) = 1
