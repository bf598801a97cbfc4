SELECT r.*, name AS fund_name, category
FROM recommendations r LEFT JOIN funds ON symbol = fund_symbol
