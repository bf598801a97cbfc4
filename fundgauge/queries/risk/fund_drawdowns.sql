-- with: settled_bars
WITH falls AS (
    SELECT *, close / max(close) OVER (PARTITION BY fund_symbol ORDER BY date) - 1 AS drawdown
    FROM settled_bars
    WHERE close > 0
), troughs AS (
    SELECT * FROM falls
    WHERE drawdown < 0
    QUALIFY row_number() OVER (PARTITION BY fund_symbol ORDER BY drawdown, date) = 1
), peaks AS (
    SELECT falls.* FROM falls JOIN troughs USING (fund_symbol)
    WHERE falls.date < troughs.date
    QUALIFY row_number() OVER (
        PARTITION BY fund_symbol ORDER BY falls.close DESC, falls.date DESC) = 1
)
SELECT fund_symbol, coalesce(t.drawdown, 0) AS max_drawdown, p.date AS peak_date,
       p.close AS peak_close, t.date AS trough_date, t.close AS trough_close,
       (SELECT min(date) FROM falls f
        WHERE f.fund_symbol = t.fund_symbol AND f.date > t.date AND f.close >= p.close
       ) AS recovery_date
FROM (SELECT DISTINCT fund_symbol FROM falls)
LEFT JOIN troughs t USING (fund_symbol)
LEFT JOIN peaks p USING (fund_symbol)
