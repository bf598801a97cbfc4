SELECT *, count(*) OVER g AS group_rows, count(DISTINCT recommendation) OVER g > 1 AS conflicting
FROM recommendations
WINDOW g AS (PARTITION BY fund_symbol, week_start, CASE WHEN fund_symbol IS NULL THEN id END)
QUALIFY row_number() OVER (g ORDER BY created_at DESC, id DESC) = 1
