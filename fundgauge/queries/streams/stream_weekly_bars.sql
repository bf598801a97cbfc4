-- with: settled_bars
SELECT fund_symbol, date_trunc('week', date)::DATE AS week_monday, count(*)::INT AS bar_count,
       arg_min(close, date) AS first_close, arg_max(close, date) AS last_close,
       min(close) AS low_close, max(close) AS high_close,
       TRY_CAST(sum(volume) AS BIGINT) AS total_volume
FROM settled_bars
GROUP BY 1, 2
