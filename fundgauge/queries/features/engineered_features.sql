-- with: carried_features
WITH filled AS (
    SELECT fund_symbol, date,
           last_value(COLUMNS(* EXCLUDE (fund_symbol, date)) IGNORE NULLS)
               OVER (PARTITION BY fund_symbol ORDER BY date DESC),
           list_count([*COLUMNS(* EXCLUDE (fund_symbol, date, close_price))]) AS known
    FROM carried_features
)
SELECT * EXCLUDE (known),
       (list_count([*COLUMNS(* EXCLUDE (fund_symbol, date, close_price, known))]) - known)::INT
           AS lookahead_fills
FROM filled
