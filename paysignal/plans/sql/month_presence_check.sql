-- month presence check over clean payments (latest version per txn_id, placeable rows).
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
score AS (SELECT (max(year_month) // 100) * 12 + max(year_month) % 100 - 1 AS s FROM clean),
wanted AS (
    SELECT CAST(o AS INTEGER) AS "offset",
           CAST(((s - o) // 12) * 100 + (s - o) % 12 + 1 AS INTEGER) AS year_month
    FROM score, range(0, 3) t(o)
)
SELECT w."offset", w.year_month, count(c.txn_id) AS payments, count(c.txn_id) > 0 AS present
FROM wanted w
LEFT JOIN clean c USING (year_month)
GROUP BY w."offset", w.year_month
