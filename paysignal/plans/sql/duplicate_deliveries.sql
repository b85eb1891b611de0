-- Exact repeated rows per load month.
WITH per_row AS (
    SELECT CAST(year(loaded_at) * 100 + month(loaded_at) AS INTEGER) AS load_month, count(*) AS copies
    FROM payments
    GROUP BY txn_id, tx_description, sender_id, receiver_id, tx_date, amount, loaded_at
)
SELECT load_month, sum(copies) AS rows, count(*) AS distinct_rows, sum(copies) - count(*) AS repeats
FROM per_row
GROUP BY load_month
HAVING sum(copies) - count(*) > 0
