WITH elements AS (
    SELECT fetch_id, fund_symbol, fetched_at,
           CASE WHEN time_zone LIKE '%/%' AND time_zone NOT LIKE 'SystemV/%'
                     AND time_zone IN (SELECT name FROM pg_timezone_names())
                THEN time_zone ELSE 'UTC' END AS zone_name,
           unnest(bars) AS bar, generate_subscripts(bars, 1) AS place
    FROM price_fetches
    WHERE error_text IS NULL
)
SELECT fetch_id, place::INT AS position, fund_symbol, fetched_at,
       timezone(zone_name, timezone('UTC', bar.ts))::DATE AS date,
       CASE WHEN isfinite(bar.close) THEN bar.close END AS close,
       TRY_CAST(trunc(bar.volume) AS BIGINT) AS volume
FROM elements
WHERE bar.ts IS NOT NULL
