WITH usable AS (
    SELECT *, list_max(probabilities) AS confidence
    FROM pending_scores
    WHERE len(classes) > 0 AND len(probabilities) = len(classes)
      AND len(list_intersect(classes, [0, 1, 2, 3, 4])) = len(classes)
      AND len([p FOR p IN probabilities IF p BETWEEN 0 AND 1]) = len(classes)
)
SELECT score_id, fund_symbol, name AS fund_name, date,
       CASE WHEN isfinite(current_price) THEN current_price END AS current_price,
       DATE '2025-06-28' AS week_start,
       ['STRONG_SELL', 'SELL', 'HOLD', 'BUY', 'STRONG_BUY'][
           1 + list_min([c FOR c, i IN classes IF probabilities[i] = confidence])
       ] AS recommendation,
       confidence
FROM usable JOIN funds ON symbol = fund_symbol
