-- edge month text aggregates over clean payments (latest version per txn_id, placeable rows).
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
f AS (
    SELECT sender_id, receiver_id, year_month, amount,
           length(tx_description) AS length_transaction,
           CASE WHEN NOT (regexp_matches(substr(tx_description, 2), '\p{Ll}')
                          AND NOT regexp_matches(substr(tx_description, 2), '[\p{Lu}\p{Lt}]'))
                 AND NOT (regexp_matches(tx_description, '\p{Lu}')
                          AND NOT regexp_matches(tx_description, '[\p{Ll}\p{Lt}]'))
                THEN 1 ELSE 0 END AS mixedcase,
           CASE WHEN regexp_matches(tx_description, '\p{Ll}')
                 AND NOT regexp_matches(tx_description, '[\p{Lu}\p{Lt}]') THEN 1 ELSE 0 END AS lowercase,
           CASE WHEN regexp_matches(tx_description, '\p{Lu}')
                 AND NOT regexp_matches(tx_description, '[\p{Ll}\p{Lt}]') THEN 1 ELSE 0 END AS upper_case,
           len(regexp_extract_all(tx_description, '[^\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')) AS number_words,
           CASE WHEN regexp_matches(tx_description, '[!-/:-@\[-`{-~]') THEN 1 ELSE 0 END AS punctuation_found,
           CASE WHEN regexp_matches(tx_description, '[^\p{Nd}!-/:-@\[-`{-~]') THEN 0 ELSE 1 END AS all_punctuation_or_number,
           CASE WHEN regexp_matches(tx_description, '\p{Nd}') THEN 1 ELSE 0 END AS number_contains,
           coalesce(list_max(list_transform(regexp_extract_all(tx_description, '[^\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda w: length(w))), 0) AS longest_word
    FROM clean
),
g AS (
    SELECT *, CASE WHEN length_transaction = 0 THEN 0.0 ELSE number_words / length_transaction END AS words_prop_length
    FROM f
)
SELECT sender_id, receiver_id, year_month,
       count(*) AS num_trans_sum,
       avg(coalesce(amount, 0)) AS amount_mean,
       avg(mixedcase) AS mixedcase_mean,
       avg(lowercase) AS lowercase_mean,
       avg(upper_case) AS upper_case_mean,
       avg(punctuation_found) AS punctuation_found_mean,
       avg(all_punctuation_or_number) AS all_punctuation_or_number_mean,
       avg(number_contains) AS number_contains_mean,
       min(length_transaction) AS length_transaction_min,
       max(length_transaction) AS length_transaction_max,
       median(length_transaction) AS length_transaction_median,
       min(longest_word) AS longest_word_min,
       max(longest_word) AS longest_word_max,
       median(longest_word) AS longest_word_median,
       min(number_words) AS number_words_min,
       max(number_words) AS number_words_max,
       median(number_words) AS number_words_median,
       min(words_prop_length) AS words_prop_length_min,
       max(words_prop_length) AS words_prop_length_max,
       median(words_prop_length) AS words_prop_length_median
FROM g
GROUP BY sender_id, receiver_id, year_month
