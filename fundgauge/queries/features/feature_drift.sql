-- with: engineered_features
WITH cells AS (
    SELECT feature, x, date_trunc('month', date)::DATE AS month_start
    FROM (UNPIVOT engineered_features
          ON COLUMNS(* EXCLUDE (fund_symbol, date, close_price, lookahead_fills))
          INTO NAME feature VALUE x)
), later AS (
    SELECT * FROM cells WHERE month_start >= DATE '2025-01-01'
), pooled AS (
    SELECT feature, month_start, x, 0 AS in_baseline FROM later
    UNION ALL
    SELECT feature, m.month_start, x, 1
    FROM cells JOIN (SELECT DISTINCT feature, month_start FROM later) m USING (feature)
    WHERE cells.month_start < DATE '2025-01-01'
), gaps AS (
    SELECT *, sum(in_baseline) OVER up_to / sum(in_baseline) OVER whole
              - sum(1 - in_baseline) OVER up_to / sum(1 - in_baseline) OVER whole AS gap
    FROM pooled
    WINDOW whole AS (PARTITION BY feature, month_start),
           up_to AS (PARTITION BY feature, month_start ORDER BY x)
)
SELECT feature, month_start,
       count(*) FILTER (in_baseline = 1) AS baseline_rows,
       count(*) FILTER (in_baseline = 0) AS month_rows,
       avg(x) FILTER (in_baseline = 1) AS baseline_mean,
       avg(x) FILTER (in_baseline = 0) AS month_mean,
       max(abs(gap)) AS ks_distance
FROM gaps
GROUP BY 1, 2
HAVING baseline_rows > 0
