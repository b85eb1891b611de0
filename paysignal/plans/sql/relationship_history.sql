-- relationship history over clean payments (latest version per txn_id, placeable rows).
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
    SELECT sender_id, receiver_id, year_month, count(*) AS payments, sum(amount) AS amount_sum
    FROM clean GROUP BY ALL
)
SELECT a.sender_id, a.receiver_id,
       min(a.year_month) AS first_month,
       max(a.year_month) AS last_month,
       count(*) AS active_months,
       sum(a.payments) AS payments,
       sum(a.amount_sum) AS amount_sum,
       count(b.sender_id) AS reply_months
FROM pm a
LEFT JOIN pm b
  ON b.sender_id = a.receiver_id AND b.receiver_id = a.sender_id AND b.year_month = a.year_month
GROUP BY a.sender_id, a.receiver_id
