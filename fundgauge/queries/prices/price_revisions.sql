-- with: keyed_deliveries
WITH steps AS (
    SELECT *, lag(close) OVER w AS old_close, lag(volume) OVER w AS old_volume,
           row_number() OVER w AS delivery_no
    FROM (SELECT DISTINCT * FROM keyed_deliveries)
    WINDOW w AS (PARTITION BY fund_symbol, date ORDER BY fetched_at, bar_id)
)
SELECT bar_id, fund_symbol, date,
       row_number() OVER (PARTITION BY fund_symbol, date ORDER BY delivery_no)::INT AS revision_no,
       fetched_at, old_close, close AS new_close, old_volume, volume AS new_volume
FROM steps
WHERE delivery_no > 1 AND (close IS DISTINCT FROM old_close OR volume IS DISTINCT FROM old_volume)
