-- with: checked_updates
WITH sound_batches AS (
    SELECT batch_id
    FROM checked_updates
    GROUP BY batch_id
    HAVING bool_and(sound) AND count(*) = count(DISTINCT (fund_symbol, date))
), incoming AS (
    SELECT * EXCLUDE (update_id, batch_id, sent_at, fits, sound)
    FROM checked_updates SEMI JOIN sound_batches USING (batch_id)
    QUALIFY row_number() OVER (
        PARTITION BY fund_symbol, date ORDER BY sent_at DESC, update_id DESC) = 1
)
SELECT incoming.*, coalesce(created_at, TIMESTAMP '2025-06-28 06:00:00') AS created_at
FROM incoming LEFT JOIN fund_metrics USING (fund_symbol, date)
UNION ALL
SELECT * FROM fund_metrics ANTI JOIN incoming USING (fund_symbol, date)
