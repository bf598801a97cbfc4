-- with: metrics_backfill
SELECT * EXCLUDE (created_at) FROM metrics_backfill
