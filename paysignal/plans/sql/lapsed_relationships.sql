-- lapsed relationships over clean payments (latest version per txn_id, placeable rows).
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
),
pm AS (
    SELECT sender_id, receiver_id, year_month, count(*) AS payments,
           CASE WHEN year_month % 100 = 12 THEN year_month + 89 ELSE year_month + 1 END AS next_month
    FROM clean GROUP BY sender_id, receiver_id, year_month
)
SELECT a.sender_id, a.receiver_id, a.year_month, a.next_month, a.payments
FROM pm a
WHERE NOT EXISTS (
    SELECT 1 FROM pm b
    WHERE b.sender_id = a.sender_id AND b.receiver_id = a.receiver_id AND b.year_month = a.next_month
)
