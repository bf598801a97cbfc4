-- with: settled_ratings
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY fund_symbol ORDER BY week_start)
              - row_number() OVER (PARTITION BY fund_symbol, rated_class ORDER BY week_start)
                  AS island
    FROM settled_ratings
), periods AS (
    SELECT fund_symbol, recommendation, rated_class, min(week_start) AS valid_from,
           count(*)::INT AS ratings, avg(confidence) AS mean_confidence
    FROM islands
    GROUP BY fund_symbol, recommendation, rated_class, island
)
SELECT fund_symbol, valid_from, lead(valid_from) OVER w AS valid_to, recommendation,
       CASE sign(rated_class - lag(rated_class) OVER w)
            WHEN 1 THEN 'upgrade' WHEN -1 THEN 'downgrade' ELSE 'first' END AS change_type,
       ratings, mean_confidence
FROM periods
WINDOW w AS (PARTITION BY fund_symbol ORDER BY valid_from)
