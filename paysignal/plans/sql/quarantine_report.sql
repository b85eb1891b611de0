-- Unusable current rows per load month and reason.
WITH latest AS (
    SELECT *,
           CAST(year(loaded_at) * 100 + month(loaded_at) AS INTEGER) AS load_month
    FROM payments
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY loaded_at DESC) = 1
),
reasons AS (
    SELECT load_month, 'missing_sender' AS reason FROM latest WHERE sender_id IS NULL
    UNION ALL SELECT load_month, 'missing_receiver' FROM latest WHERE receiver_id IS NULL
    UNION ALL SELECT load_month, 'missing_date' FROM latest WHERE tx_date IS NULL
    UNION ALL SELECT load_month, 'invalid_amount' FROM latest
        WHERE amount IS NOT NULL AND NOT regexp_full_match(replace(amount, ',', ''), '-?[0-9]+(\.[0-9]+)?')
    UNION ALL SELECT load_month, 'missing_amount' FROM latest WHERE amount IS NULL
    UNION ALL SELECT load_month, 'missing_text' FROM latest WHERE tx_description IS NULL
)
SELECT load_month, reason, count(*) AS rows
FROM reasons
GROUP BY load_month, reason
