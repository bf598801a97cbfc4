-- with: recommendation_outcomes
SELECT rated_class, least(floor(confidence * 10), 9)::INT AS confidence_band, count(*) AS ratings,
       count(*) FILTER (rated_class = realized_class) AS hits, hits / ratings AS hit_rate,
       avg(confidence) AS mean_confidence,
       avg(pow(confidence - (rated_class = realized_class)::INT, 2)) AS squared_error
FROM recommendation_outcomes
WHERE realized_class IS NOT NULL AND confidence BETWEEN 0 AND 1
GROUP BY 1, 2
