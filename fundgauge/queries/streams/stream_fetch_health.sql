SELECT time_bucket(INTERVAL 6 HOURS, fetched_at) - to_hours(earlier) AS window_start,
       count(*) AS fetches, count(error_text) AS failed_fetches,
       count(*) FILTER (error_text IS NULL AND coalesce(len(bars), 0) = 0) AS empty_fetches,
       coalesce(sum(len(bars)) FILTER (error_text IS NULL), 0)::BIGINT AS delivered_bars,
       count(DISTINCT fund_symbol) FILTER (error_text IS NOT NULL) AS failed_funds
FROM (SELECT *, unnest([0, 6, 12, 18]) AS earlier FROM price_fetches)
GROUP BY 1
