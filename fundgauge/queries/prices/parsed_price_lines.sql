WITH fields AS (
    SELECT *, string_split(line_text, ',') AS f,
           line_text = 'Symbol,Date,Open,High,Low,Close,Volume'
               OR trim(line_text, ' ') = '' AS skipped
    FROM price_lines
), texts AS (
    SELECT *, trim(f[1], ' ') AS s, trim(f[6], ' ') AS c, trim(f[7], ' ') AS v,
           TRY_CAST(regexp_extract(trim(f[2], ' '), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) AS d
    FROM fields
), marked AS (
    SELECT *, coalesce(len(f) = 7 AND s <> '' AND d >= DATE '0001-01-01'
                       AND regexp_full_match(c, '|NaN|-?[0-9]{1,18}(\.[0-9]+)?')
                       AND regexp_full_match(v, '|NaN|-?[0-9]{1,18}(\.[0-9]+)?'), false) AS good
    FROM texts
)
SELECT file_name, line_no, line_text, skipped, good, NOT skipped AND NOT good AS bad,
       CASE WHEN good THEN s END AS fund_symbol,
       CASE WHEN good THEN d END AS date,
       CASE WHEN good AND c <> 'NaN' THEN TRY_CAST(c AS DOUBLE) END AS close,
       CASE WHEN good THEN TRY_CAST(split_part(v, '.', 1) AS BIGINT) END AS volume
FROM marked
