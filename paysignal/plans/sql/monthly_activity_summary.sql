-- monthly activity summary over clean payments (latest version per txn_id, placeable rows).
WITH latest AS (
    SELECT * FROM payments
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY loaded_at DESC) = 1
),
clean AS (
    SELECT txn_id,
           coalesce(tx_description, '') AS tx_description,
           sender_id,
           receiver_id,
           tx_date,
           CASE WHEN regexp_full_match(replace(amount, ',', ''), '-?[0-9]+(\.[0-9]+)?')
                THEN CAST(replace(amount, ',', '') AS DOUBLE) END AS amount,
           CAST(year(tx_date) * 100 + month(tx_date) AS INTEGER) AS year_month,
           loaded_at
    FROM latest
    WHERE sender_id IS NOT NULL AND receiver_id IS NOT NULL AND tx_date IS NOT NULL
)
SELECT year_month,
       count(*) AS payments,
       count(DISTINCT (sender_id, receiver_id)) AS pairs,
       count(DISTINCT sender_id) AS senders,
       count(DISTINCT receiver_id) AS receivers,
       sum(amount) AS total_amount,
       count(*) FILTER (WHERE amount IS NULL) AS null_amounts,
       count(*) FILTER (WHERE NOT regexp_matches(tx_description, '[^\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]')) AS empty_texts,
       count(*) FILTER (WHERE sender_id = receiver_id) AS self_payments
FROM clean
GROUP BY year_month
