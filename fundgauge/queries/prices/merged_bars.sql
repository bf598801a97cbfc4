-- with: merge_price_sources
SELECT * EXCLUDE (source_table) FROM merge_price_sources
