-- hot sender profile over clean payments (latest version per txn_id, placeable rows).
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
hot AS (
    SELECT sender_id FROM clean GROUP BY sender_id ORDER BY count(*) DESC, sender_id LIMIT 1
),
monthly AS (SELECT year_month, count(*) AS total FROM clean GROUP BY year_month)
SELECT c.sender_id, c.year_month,
       count(*) AS payments,
       count(DISTINCT c.receiver_id) AS receivers,
       sum(c.amount) AS amount_sum,
       count(*) / any_value(m.total) AS share
FROM clean c
JOIN hot USING (sender_id)
JOIN monthly m USING (year_month)
GROUP BY c.sender_id, c.year_month
