-- coverage audit over clean payments (latest version per txn_id, placeable rows).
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
score AS (SELECT max(year_month) AS s FROM clean),
bounds AS (
    SELECT s, (s // 100) * 12 + s % 100 - 1 - 2 AS start_idx FROM score
),
win AS (
    SELECT s, CAST((start_idx // 12) * 100 + start_idx % 12 + 1 AS INTEGER) AS start_ym FROM bounds
)
SELECT CAST(w.s AS INTEGER) AS score_year_month,
       2 AS lag,
       make_date(w.start_ym // 100, w.start_ym % 100, 1) AS window_start,
       last_day(make_date(w.s // 100, w.s % 100, 1)) AS window_end,
       (SELECT count(*) FROM clean WHERE year_month BETWEEN w.start_ym AND w.s) AS in_window,
       (SELECT count(*) FROM clean WHERE year_month < w.start_ym) AS before_window,
       (SELECT count(*) FROM clean WHERE year_month > w.s) AS after_window,
       (SELECT count(*) FROM latest
         WHERE sender_id IS NULL OR receiver_id IS NULL OR tx_date IS NULL) AS quarantined
FROM win w
