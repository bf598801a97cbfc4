-- with: bar_changes
SELECT fund_symbol, date, k AS window_bars,
       p / nullif(lag(p, k) OVER (PARTITION BY fund_symbol, k ORDER BY date), 0) - 1
           AS period_return,
       CASE WHEN count(r) OVER w < k THEN NULL
            WHEN min(r) OVER w = max(r) OVER w THEN 0
            ELSE stddev_samp(r) OVER w * sqrt(252) END AS volatility,
       CASE WHEN count(close) OVER w = k THEN avg(close) OVER w END AS sma,
       CASE WHEN n >= k
            THEN 100 * sum(greatest(change, 0)) OVER w / nullif(sum(abs(change)) OVER w, 0)
       END AS rsi
FROM (SELECT *, unnest([14, 50, 200]) AS k FROM bar_changes)
WINDOW w AS (PARTITION BY fund_symbol, k ORDER BY date ROWS k - 1 PRECEDING)
