-- with: settled_ratings
SELECT fund_symbol, week_start, recommendation, confidence,
       lag(recommendation) OVER w AS previous_recommendation,
       CASE sign(rated_class - lag(rated_class) OVER w)
            WHEN 1 THEN 'upgrade' WHEN -1 THEN 'downgrade' WHEN 0 THEN 'unchanged'
            ELSE 'first' END AS change_type
FROM settled_ratings
WINDOW w AS (PARTITION BY fund_symbol ORDER BY week_start)
QUALIFY lead(week_start) OVER w IS NULL
