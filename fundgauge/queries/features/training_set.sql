-- with: engineered_features, return_labels
SELECT *
FROM (SELECT e.* EXCLUDE (close_price, lookahead_fills), future_return, label
      FROM engineered_features e JOIN return_labels USING (fund_symbol, date))
WHERE COLUMNS(*) IS NOT NULL
