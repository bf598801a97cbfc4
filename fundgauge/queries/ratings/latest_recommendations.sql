SELECT id,
       row_number() OVER (ORDER BY r.created_at DESC, fund_symbol NULLS LAST, id DESC)::INT
           AS position,
       fund_symbol, name AS fund_name, r.* EXCLUDE (id, fund_symbol)
FROM recommendations r LEFT JOIN funds ON symbol = fund_symbol
QUALIFY position <= 50
