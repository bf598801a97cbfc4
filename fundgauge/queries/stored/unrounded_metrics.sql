-- with: technical_indicators
SELECT * RENAME (close AS close_price) FROM technical_indicators WHERE returns_1w IS NOT NULL
