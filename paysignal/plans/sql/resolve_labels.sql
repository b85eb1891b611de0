-- One current label per relationship-month.
SELECT sender_id, receiver_id, year_month,
       first(label ORDER BY reviewed_at DESC, case_id DESC) AS label,
       count(*) AS reviews,
       min(label) <> max(label) AS conflicting
FROM abuse_labels
WHERE label IS NOT NULL
GROUP BY sender_id, receiver_id, year_month
