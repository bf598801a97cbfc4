-- with: newest_features
SELECT * EXCLUDE (metric_rows) REPLACE (close_price::DECIMAL(10, 2) AS close_price)
FROM newest_features
WHERE COLUMNS(* EXCLUDE (close_price)) IS NOT NULL
