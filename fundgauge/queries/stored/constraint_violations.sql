-- with: checked_updates
WITH counts AS (
    SELECT 'fund_listings' AS table_name, count(*) AS checked_rows,
           count(*) FILTER (symbol IS NULL OR name IS NULL) AS missing_value,
           count(*) FILTER (length(symbol) > 10 OR length(name) > 200 OR length(category) > 100)
               AS too_long,
           count(symbol) - count(DISTINCT symbol) AS duplicate_key
    FROM fund_listings
    UNION ALL BY NAME
    SELECT 'metric_updates' AS table_name, count(*) AS checked_rows,
           count(*) FILTER (fund_symbol IS NULL OR date IS NULL) AS missing_value,
           count(*) FILTER (length(fund_symbol) > 10) AS too_long,
           count(*) FILTER (fund_symbol IS NOT NULL AND date IS NOT NULL)
               - count(DISTINCT (batch_id, fund_symbol, date))
                     FILTER (fund_symbol IS NOT NULL AND date IS NOT NULL) AS duplicate_key,
           count(fund_symbol) - count(symbol) AS unknown_fund,
           count(*) FILTER (NOT fits) AS out_of_range
    FROM checked_updates LEFT JOIN funds ON symbol = fund_symbol
    UNION ALL BY NAME
    SELECT 'pending_scores' AS table_name, count(*) AS checked_rows,
           count(*) - count(fund_symbol) AS missing_value,
           count(fund_symbol) - count(symbol) AS unknown_fund,
           count(*) FILTER (isfinite(current_price))
               - count(*) FILTER (abs(round(TRY_CAST(current_price AS DECIMAL(38, 9)), 2))
                                  < 100000000) AS out_of_range
    FROM pending_scores LEFT JOIN funds ON symbol = fund_symbol
)
SELECT table_name, rule, violations, checked_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, checked_rows))
      INTO NAME rule VALUE violations)
