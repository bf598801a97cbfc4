-- with: return_labels
SELECT * EXCLUDE (label_name) FROM return_labels WHERE label IS NOT NULL
