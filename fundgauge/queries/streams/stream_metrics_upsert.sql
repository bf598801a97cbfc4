-- with: checked_updates
WITH winners AS (
    SELECT * EXCLUDE (update_id, batch_id, sent_at, fits, sound), update_id
    FROM checked_updates
    WHERE sound
    QUALIFY row_number() OVER (
        PARTITION BY fund_symbol, date ORDER BY sent_at DESC, update_id DESC) = 1
)
SELECT * FROM winners
UNION ALL
SELECT * EXCLUDE (created_at), NULL FROM fund_metrics ANTI JOIN winners USING (fund_symbol, date)
