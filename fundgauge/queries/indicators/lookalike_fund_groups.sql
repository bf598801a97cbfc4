-- with: correlated_fund_pairs
WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([symbol_a, symbol_b]) AS one, unnest([symbol_b, symbol_a]) AS other
    FROM correlated_fund_pairs
), reach AS (
    SELECT symbol, symbol AS reached FROM funds
    UNION
    SELECT symbol, other FROM reach JOIN links ON one = reached
)
SELECT symbol, min(reached) AS group_symbol, count(*) AS group_funds, count(other) AS direct_links
FROM reach LEFT JOIN links ON one = symbol AND other = reached
GROUP BY symbol
