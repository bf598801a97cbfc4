-- with: keyed_deliveries, settled_bars
WITH islands AS (
    SELECT *, date - lag(date) OVER w AS gap,
           row_number() OVER w
               - row_number() OVER (PARTITION BY fund_symbol, close ORDER BY date) AS island
    FROM settled_bars
    WINDOW w AS (PARTITION BY fund_symbol ORDER BY date)
), runs AS (
    SELECT *, count(close) OVER (PARTITION BY fund_symbol, close, island) AS flat_run FROM islands
)
SELECT fund_symbol, raw_rows, count(*) AS bar_count, min(date) AS first_date,
       max(date) AS last_date,
       count(*) FILTER (close IS NULL) AS missing_closes,
       count(*) FILTER (close <= 0) AS nonpositive_closes,
       count(*) FILTER (volume IS NULL) AS missing_volumes,
       max(gap)::INT AS longest_gap_days, max(flat_run)::INT AS longest_flat_run
FROM runs
JOIN (SELECT fund_symbol, count(*) AS raw_rows FROM keyed_deliveries GROUP BY 1) USING (fund_symbol)
GROUP BY fund_symbol, raw_rows
