-- with: keyed_deliveries, fetched_bars, parsed_price_lines
WITH timed AS (
    SELECT fund_symbol, date, close, volume, source_table
    FROM (SELECT *, bar_id AS id, 'price_bars' AS source_table FROM keyed_deliveries
          UNION ALL BY NAME
          SELECT *, fetch_id AS id, 'price_fetches' AS source_table FROM fetched_bars)
    QUALIFY row_number() OVER (
        PARTITION BY fund_symbol, date
        ORDER BY fetched_at DESC, source_table = 'price_fetches' DESC, id DESC, position DESC) = 1
)
SELECT * FROM timed
UNION ALL
SELECT fund_symbol, date, close, volume, 'price_lines'
FROM parsed_price_lines ANTI JOIN timed USING (fund_symbol, date)
WHERE good
QUALIFY row_number() OVER (PARTITION BY fund_symbol, date ORDER BY file_name DESC, line_no DESC) = 1
