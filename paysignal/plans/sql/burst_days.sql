-- burst days over clean payments (latest version per txn_id, placeable rows).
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
SELECT sender_id, receiver_id, CAST(tx_date AS DATE) AS day,
       count(*) AS payments, sum(amount) AS amount_sum, count(DISTINCT tx_description) AS descriptions
FROM clean
GROUP BY sender_id, receiver_id, CAST(tx_date AS DATE)
HAVING count(*) >= 5
