SELECT * FROM metric_updates
