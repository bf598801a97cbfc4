-- with: row_features
SELECT fund_symbol, date,
       last_value(COLUMNS(* EXCLUDE (fund_symbol, date)) IGNORE NULLS)
           OVER (PARTITION BY fund_symbol ORDER BY date)
FROM row_features
