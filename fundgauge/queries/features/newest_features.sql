-- with: row_features
SELECT fund_symbol, max(date) AS date, arg_max(COLUMNS(* EXCLUDE (fund_symbol, date)), date),
       count(*)::INT AS metric_rows
FROM (SELECT * FROM row_features
      QUALIFY row_number() OVER (PARTITION BY fund_symbol ORDER BY date DESC) <= 300)
GROUP BY fund_symbol
