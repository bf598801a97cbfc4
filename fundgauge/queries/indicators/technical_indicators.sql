-- with: bar_changes
WITH raw AS (
    SELECT fund_symbol, date, close, volume,
           p / lag(p, 5) OVER w - 1 AS returns_1w,
           p / lag(p, 21) OVER w - 1 AS returns_1m,
           p / lag(p, 63) OVER w - 1 AS returns_3m,
           p / lag(p, 126) OVER w - 1 AS returns_6m,
           p / lag(p, 252) OVER w - 1 AS returns_1y,
           CASE WHEN count(r) OVER w30 < 30 THEN NULL
                WHEN min(r) OVER w30 = max(r) OVER w30 THEN 0
                ELSE stddev_samp(r) OVER w30 * sqrt(252) END AS volatility_30d,
           CASE WHEN count(r) OVER w252 = 252 AND min(r) OVER w252 < max(r) OVER w252
                THEN avg(r) OVER w252 / stddev_samp(r) OVER w252 * sqrt(252) END AS sharpe_ratio,
           CASE WHEN n >= 14
                THEN 100 * sum(greatest(change, 0)) OVER w14 / sum(abs(change)) OVER w14
           END AS rsi_14,
           CASE WHEN count(close) OVER w50 = 50 THEN avg(close) OVER w50 END AS sma_50,
           CASE WHEN count(close) OVER w200 = 200 THEN avg(close) OVER w200 END AS sma_200
    FROM bar_changes
    WINDOW w AS (PARTITION BY fund_symbol ORDER BY date),
           w14 AS (PARTITION BY fund_symbol ORDER BY date ROWS 13 PRECEDING),
           w30 AS (PARTITION BY fund_symbol ORDER BY date ROWS 29 PRECEDING),
           w50 AS (PARTITION BY fund_symbol ORDER BY date ROWS 49 PRECEDING),
           w200 AS (PARTITION BY fund_symbol ORDER BY date ROWS 199 PRECEDING),
           w252 AS (PARTITION BY fund_symbol ORDER BY date ROWS 251 PRECEDING)
)
SELECT fund_symbol, date, close, volume,
       CASE WHEN isfinite(COLUMNS('^(?:returns|volatility|sharpe|rsi|sma)_.*'))
            THEN COLUMNS('^(?:returns|volatility|sharpe|rsi|sma)_.*') END AS '\0'
FROM raw
