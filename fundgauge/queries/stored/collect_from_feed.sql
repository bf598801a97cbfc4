-- with: merged_bars as settled_bars, collect_metrics
SELECT * FROM collect_metrics
