-- Payments delivered in more than one distinct version.
WITH versions AS (SELECT DISTINCT * FROM payments)
SELECT txn_id,
       count(*) AS versions,
       min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at,
       first(amount ORDER BY loaded_at ASC) AS first_amount,
       first(amount ORDER BY loaded_at DESC) AS current_amount,
       first(amount ORDER BY loaded_at ASC) IS DISTINCT FROM first(amount ORDER BY loaded_at DESC) AS amount_changed
FROM versions
GROUP BY txn_id
HAVING count(*) > 1
