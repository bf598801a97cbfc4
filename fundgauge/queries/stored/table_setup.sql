WITH counted AS (
    UNPIVOT (SELECT 'funds' AS table_name, count(*) AS table_rows, count(COLUMNS(*)) FROM funds)
    ON COLUMNS(* EXCLUDE (table_name, table_rows)) INTO NAME column_name VALUE filled
), counted_metrics AS (
    UNPIVOT (SELECT 'fund_metrics' AS table_name, count(*) AS table_rows, count(COLUMNS(*))
             FROM fund_metrics)
    ON COLUMNS(* EXCLUDE (table_name, table_rows)) INTO NAME column_name VALUE filled
), counted_ratings AS (
    UNPIVOT (SELECT 'recommendations' AS table_name, count(*) AS table_rows,
                    count(COLUMNS(* EXCLUDE (id)))
             FROM recommendations)
    ON COLUMNS(* EXCLUDE (table_name, table_rows)) INTO NAME column_name VALUE filled
)
SELECT table_name, column_name,
       row_number() OVER (PARTITION BY table_name ORDER BY ordinal_position)::INT AS position,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            ELSE lower(data_type) END AS data_type,
       table_rows, table_rows - filled AS null_values
FROM (FROM counted UNION ALL FROM counted_metrics UNION ALL FROM counted_ratings)
JOIN information_schema.columns USING (table_name, column_name)
