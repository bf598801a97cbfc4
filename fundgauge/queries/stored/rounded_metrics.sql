-- with: unrounded_metrics
WITH guarded AS (
    SELECT *, TRY_CAST(trunc(volume) AS BIGINT) AS whole_volume,
           [round(TRY_CAST(x AS DECIMAL(38, 9)), 2) FOR x IN [close_price, sma_50, sma_200]] AS p,
           [round(TRY_CAST(x AS DECIMAL(38, 9)), 4)
            FOR x IN [returns_1w, returns_1m, returns_3m, returns_6m, returns_1y,
                      volatility_30d, sharpe_ratio, rsi_14]] AS m,
           len([x FOR x IN [close_price, sma_50, sma_200, returns_1w, returns_1m, returns_3m,
                            returns_6m, returns_1y, volatility_30d, sharpe_ratio, rsi_14, volume]
                IF isfinite(x)]) AS numbers
    FROM unrounded_metrics
)
SELECT * EXCLUDE (whole_volume, p, m, numbers) REPLACE (
           TRY_CAST(p[1] AS DECIMAL(10, 2)) AS close_price,
           whole_volume AS volume,
           TRY_CAST(m[1] AS DECIMAL(8, 4)) AS returns_1w,
           TRY_CAST(m[2] AS DECIMAL(8, 4)) AS returns_1m,
           TRY_CAST(m[3] AS DECIMAL(8, 4)) AS returns_3m,
           TRY_CAST(m[4] AS DECIMAL(8, 4)) AS returns_6m,
           TRY_CAST(m[5] AS DECIMAL(8, 4)) AS returns_1y,
           TRY_CAST(m[6] AS DECIMAL(8, 4)) AS volatility_30d,
           TRY_CAST(m[7] AS DECIMAL(8, 4)) AS sharpe_ratio,
           TRY_CAST(m[8] AS DECIMAL(8, 4)) AS rsi_14,
           TRY_CAST(p[2] AS DECIMAL(10, 2)) AS sma_50,
           TRY_CAST(p[3] AS DECIMAL(10, 2)) AS sma_200),
       numbers = len([x FOR x IN p IF abs(x) < 100000000]) + len([x FOR x IN m IF abs(x) < 10000])
                 + (whole_volume IS NOT NULL)::INT AS fits
FROM guarded
