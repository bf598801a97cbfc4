-- with: recommendation_outcomes
SELECT * FROM recommendation_outcomes WHERE realized_return IS NOT NULL
