-- with: fetched_bars
-- Each response stands in for a fund, so that its windows start anew.
SELECT fetch_id AS fund_symbol, date, close, volume
FROM fetched_bars
QUALIFY position = max(position) OVER (PARTITION BY fetch_id, date)
