-- Distinct amount texts and their parsed values.
SELECT amount, value, value IS NOT NULL AS valid
FROM (
    SELECT DISTINCT amount,
           CASE WHEN regexp_full_match(replace(amount, ',', ''), '-?[0-9]+(\.[0-9]+)?')
                THEN CAST(replace(amount, ',', '') AS DOUBLE) END AS value
    FROM payments
    WHERE amount IS NOT NULL
)
