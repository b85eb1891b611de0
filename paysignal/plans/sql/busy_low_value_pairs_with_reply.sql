-- busy low value pairs with reply over clean payments (latest version per txn_id, placeable rows).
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
month AS (SELECT * FROM clean WHERE year_month = (SELECT max(year_month) FROM clean)),
daily AS (
    SELECT sender_id, receiver_id, CAST(tx_date AS DATE) AS day, count(*) AS n FROM month GROUP BY ALL
),
cadence AS (
    SELECT sender_id, receiver_id, count(*) AS date, max(n) AS max_trans_in_day,
           CAST(date_diff('day', min(day), max(day)) AS INTEGER) AS day_between_max_min
    FROM daily GROUP BY ALL
),
pairs AS (
    SELECT sender_id, receiver_id,
           count(*) AS num_trans_sum,
           avg(coalesce(amount, 0)) AS amount_mean,
           median(length(tx_description)) AS length_transaction_median,
           median(len(regexp_extract_all(tx_description, '[^\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'))) AS number_words_median
    FROM month GROUP BY ALL
)
SELECT p.sender_id, p.receiver_id, p.num_trans_sum, p.amount_mean,
       p.length_transaction_median, p.number_words_median,
       c.date, c.max_trans_in_day, c.day_between_max_min,
       EXISTS (SELECT 1 FROM pairs r WHERE r.sender_id = p.receiver_id AND r.receiver_id = p.sender_id) AS has_reply
FROM pairs p
JOIN cadence c USING (sender_id, receiver_id)
ORDER BY p.num_trans_sum DESC, p.amount_mean, p.sender_id, p.receiver_id
