-- pair gap months over clean payments (latest version per txn_id, placeable rows).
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
    SELECT DISTINCT sender_id, receiver_id, (year_month // 100) * 12 + year_month % 100 - 1 AS m FROM clean
),
span AS (
    SELECT sender_id, receiver_id, min(m) AS lo, max(m) AS hi FROM pm GROUP BY ALL
),
every AS (
    SELECT sender_id, receiver_id, unnest(generate_series(lo + 1, hi - 1)) AS m FROM span WHERE hi - lo > 1
)
SELECT e.sender_id, e.receiver_id, CAST((e.m // 12) * 100 + e.m % 12 + 1 AS INTEGER) AS gap_month
FROM every e
ANTI JOIN pm USING (sender_id, receiver_id, m)
