-- with: training_set, variable_positions
SELECT *
FROM (UNPIVOT training_set ON COLUMNS(* EXCLUDE (fund_symbol, date, label))
      INTO NAME variable VALUE x)
JOIN variable_positions USING (variable)
